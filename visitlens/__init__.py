"""visitlens: data-quality engine for health-care visit extracts on Apache Spark.

The library finds and resolves duplicate visit records with per-facility
rules, decodes multi-valued race codes into per-facility breakdowns, and
reports how completely each facility fills in each field, grouped into
priority tiers. Every operator takes and returns Spark DataFrames.
"""

from visitlens.profile import DEFAULT_PROFILE, Profile

__all__ = ["DEFAULT_PROFILE", "Profile"]
