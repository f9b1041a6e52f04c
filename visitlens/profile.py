"""Column roles and default values shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass, field

# Strings that senders use in place of a missing value. Matching is exact:
# case and spaces count, so 'None' or ' ' is a real value.
PLACEHOLDERS: tuple[str, ...] = (
    "",
    "none",
    "[]",
    "Not Reported or Null",
    "Not Categorized",
    ";NR;",
    "-1",
)

# The 72 fields of a visit record as the senders deliver them, in file order.
SOURCE_FIELDS: tuple[str, ...] = (
    "HospitalName", "C_Processed_Facility_ID", "C_Visit_Date_Time",
    "C_Unique_Patient_ID", "Visit_ID", "C_Patient_Class", "DischargeDiagnosis",
    "Race_flat", "Admit_Date_Time", "ChiefComplaintOrig", "Age",
    "Facility_Type_Code", "C_Patient_County", "C_FacType_Patient_Class",
    "Patient_Zip", "C_Death", "Treating_Facility_ID", "Sending_Facility_ID",
    "Trigger_Event", "DischargeDisposition", "c_race", "Ethnicity_flat",
    "c_ethnicity", "C_Patient_Age", "C_Patient_Age_Units", "Birth_Date_Time",
    "MedRecNo", "Patient_City", "Patient_State", "Patient_Country",
    "Discharge_Date_Time", "Recorded_Date_Time", "Diagnosis_Type",
    "Admit_Reason_Code", "Height", "Height_Units", "Weight", "Weight_Units",
    "Body_Mass_Index", "Smoking_Status_Code", "DeathIndicator", "Death_Date_Time",
    "Pregnancy_Status_Code", "Travel_History", "Initial_Acuity_Code",
    "Initial_Acuity_Combo", "TriageNotesOrig", "Systolic_Blood_Pressure",
    "Systolic_Blood_Pressure_Units", "Diastolic_Blood_Pressure",
    "Diastolic_Blood_Pressure_Units", "Systolic_Diastolic_Blood_Pressure",
    "Systolic_Diastolic_Blood_Pressure_Units", "Initial_Pulse_Oximetry",
    "Initial_Temp", "Admit_Source", "Admission_Type", "Onset_Date",
    "ClinicalImpression", "Hospital_Unit_Code", "Hospital_Unit_Description",
    "Problem_List_Code", "Problem_List_Combo", "Medication_List",
    "Medication_Code", "Medication_Combo", "Procedure_Code", "Procedure_Combo",
    "Insurance_Coverage", "Insurance_Company_ID", "Procedure_Date_Time",
    "Diagnosis_Date_Time",
)

# The three priority tiers of the completeness reports, fields in report
# order. Age and C_Patient_County are in tiers 1 and 2. The store's
# report_fields table carries the same layout and is what the jobs read.
DEFAULT_TIERS: dict[int, tuple[str, ...]] = {
    1: (
        "Admit_Date_Time", "ChiefComplaintOrig", "DischargeDiagnosis", "Age",
        "C_Patient_Class", "Facility_Type_Code", "C_Patient_County",
        "C_FacType_Patient_Class", "Visit_ID", "C_Unique_Patient_ID", "Patient_Zip",
        "C_Death", "Treating_Facility_ID", "Sending_Facility_ID", "Trigger_Event",
    ),
    2: (
        "DischargeDisposition", "Race_flat", "c_race", "Ethnicity_flat", "c_ethnicity",
        "Age", "C_Patient_Age", "C_Patient_Age_Units", "Birth_Date_Time", "MedRecNo",
        "C_Patient_County", "Patient_City", "Patient_State", "Patient_Country",
        "Discharge_Date_Time", "Recorded_Date_Time", "Diagnosis_Type", "Admit_Reason_Code",
    ),
    3: (
        "Height", "Height_Units", "Weight", "Weight_Units", "Body_Mass_Index",
        "Smoking_Status_Code", "DeathIndicator", "Death_Date_Time",
        "Pregnancy_Status_Code", "Travel_History", "Initial_Acuity_Code",
        "Initial_Acuity_Combo", "TriageNotesOrig", "Systolic_Blood_Pressure",
        "Systolic_Blood_Pressure_Units", "Diastolic_Blood_Pressure",
        "Diastolic_Blood_Pressure_Units", "Systolic_Diastolic_Blood_Pressure",
        "Systolic_Diastolic_Blood_Pressure_Units", "Initial_Pulse_Oximetry",
        "Initial_Temp", "Admit_Source", "Admission_Type", "Onset_Date",
        "ClinicalImpression", "Hospital_Unit_Code", "Hospital_Unit_Description",
        "Problem_List_Code", "Problem_List_Combo", "Medication_List",
        "Medication_Code", "Medication_Combo", "Procedure_Code", "Procedure_Combo",
        "Insurance_Coverage", "Insurance_Company_ID", "Procedure_Date_Time",
        "Diagnosis_Date_Time",
    ),
}

# Duplicate policies a facility can have.
POLICIES: tuple[str, ...] = ("latest_with_ties", "latest_one", "nonempty", "keep_all")

# Labels added to the race code table: a list of two or more codes, and a
# code (or empty or missing list) that the table does not know.
MULTI_LABEL = "Multiracial"
UNMAPPED_LABEL = "Unmapped"


@dataclass(frozen=True)
class Profile:
    """Names of the columns that play a role, and the value lists.

    The defaults describe the visit extract; another feed with other column
    names can pass its own profile to every operator.
    """

    facility: str = "HospitalName"
    key: tuple[str, ...] = ("C_Unique_Patient_ID", "Visit_ID", "C_Patient_Class")
    visit_time: str = "C_Visit_Date_Time"
    diagnosis: str = "DischargeDiagnosis"
    race: str = "Race_flat"
    row_id: str = "row_id"
    received_at: str = "received_at"
    batch_id: str = "batch_id"
    facility_id: str = "C_Processed_Facility_ID"
    patient_class: str = "C_Patient_Class"
    record_number: str = "MedRecNo"
    chief_complaint: str = "ChiefComplaintOrig"
    placeholders: tuple[str, ...] = PLACEHOLDERS
    source_fields: tuple[str, ...] = SOURCE_FIELDS
    multi_label: str = MULTI_LABEL
    unmapped_label: str = UNMAPPED_LABEL
    extract_order: tuple[str, ...] = field(
        default=("HospitalName", "C_Processed_Facility_ID", "C_Visit_Date_Time")
    )

    @property
    def patient(self) -> str:
        return self.key[0]

    @property
    def visit(self) -> str:
        return self.key[1]


DEFAULT_PROFILE = Profile()
