"""Ready-made jobs over a visit store folder.

Each job takes a SparkSession and the folder that holds the store's tables
(``visit_extract.parquet``, ``facility_policies.parquet`` and so on) and
returns a lazy DataFrame with the job's documented columns. The operators
they call take DataFrames and can be used on any source.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import audit, completeness, dedup, race
from visitlens.operators.packing import packed
from visitlens.profile import DEFAULT_PROFILE as P
from visitlens.sources.tables import VisitStore, tier_fields, tier_layout


def _store(spark: SparkSession, root: str) -> VisitStore:
    return VisitStore(spark, root)


def _clean(s: VisitStore) -> DataFrame:
    return dedup.clean_visits(s.visits, s.policies)


def _clean_filled(s: VisitStore, fields: Sequence[str]) -> DataFrame:
    """Clean visits for reports that only ask whether ``fields`` are filled."""
    return completeness.filled_only(s.visits, fields, lambda visits: dedup.clean_visits(visits, s.policies))


def _tiers_of(report_fields: DataFrame) -> dict[str, list[int]]:
    out: dict[str, list[int]] = {}
    for tier, names in tier_layout(report_fields).items():
        for n in names:
            out.setdefault(n, []).append(tier)
    return out


# Deduplication


def clean_visits(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated visits: unique-key rows plus each policy's survivors."""
    return _clean(_store(spark, root)).select(P.row_id)


def tagged_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit row with key count, rule, policy, keep flag and reason."""
    s = _store(spark, root)
    return dedup.tag_visits(s.visits, s.policies).select(
        P.row_id, P.facility, "key_count", "rule_group", "policy", "keep", "reason"
    )


def resolve_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Survivors of duplicated visit keys under each facility's policy."""
    s = _store(spark, root)
    return dedup.resolve_duplicates(s.visits, s.policies).select(P.row_id)


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """row_id and the six audit fields of every duplicated-key row."""
    return dedup.duplicate_audit(_store(spark, root).visits)


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose visit key occurs two or more times, with the key count."""
    return dedup.duplicate_rows(_store(spark, root).visits).select(P.row_id, "key_count")


def unique_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose visit key occurs exactly once."""
    return dedup.unique_rows(_store(spark, root).visits).select(P.row_id)


def keep_latest_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Per (visit key, facility), every row at the latest valid visit time."""
    return dedup.keep_latest_with_ties(_store(spark, root).visits).select(P.row_id)


def keep_latest_one(spark: SparkSession, root: str) -> DataFrame:
    """Per (visit key, facility), the latest row, ties to the highest row_id."""
    return dedup.keep_latest_one(_store(spark, root).visits).select(P.row_id)


def keep_nonempty_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Rows that carry a discharge diagnosis."""
    return dedup.keep_nonempty(_store(spark, root).visits, P.diagnosis).select(P.row_id)


def select_facilities(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """Rows of a list of facilities; by default those that have a policy.

    Without a list, the facilities named in facility_policies are taken, a
    list Spark derives from the store (a semi-join, no driver round trip).
    """
    s = _store(spark, root)
    if names is not None:
        return dedup.select_facilities(s.visits, names).select(P.row_id)
    listed = s.policies.select(P.facility)
    return s.visits.join(listed, P.facility, "left_semi").select(P.row_id)


# Completeness


def _tier(spark: SparkSession, root: str, tier: int) -> DataFrame:
    s = _store(spark, root)
    fields = tier_fields(s.report_fields, tier)
    return completeness.tier_report(_clean_filled(s, fields), fields)


def completeness_tier1(spark: SparkSession, root: str) -> DataFrame:
    """Tier-1 field completeness per facility, in percent."""
    return _tier(spark, root, 1)


def completeness_tier2(spark: SparkSession, root: str) -> DataFrame:
    """Tier-2 field completeness per facility, in percent."""
    return _tier(spark, root, 2)


def completeness_tier3(spark: SparkSession, root: str) -> DataFrame:
    """Tier-3 field completeness per facility, in percent."""
    return _tier(spark, root, 3)


def completeness_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: clean visits and the filled count of every reported field."""
    s = _store(spark, root)
    fields = tier_fields(s.report_fields)
    return completeness.completeness_counts(_clean_filled(s, fields), fields)


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per visit row: a 0/1 flag for every reported field."""
    s = _store(spark, root)
    return completeness.presence_flags(s.visits, tier_fields(s.report_fields))


def completeness_long(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and source field: tiers, visits, filled and percent."""
    s = _store(spark, root)
    fields = [f for f in P.source_fields if f != P.facility]
    return completeness.completeness_long(_clean_filled(s, fields), fields, _tiers_of(s.report_fields))


def completeness_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per facility, visit day and tier: visits and mean field completeness."""
    s = _store(spark, root)
    return completeness.completeness_by_day(_clean_filled(s, tier_fields(s.report_fields)), tier_layout(s.report_fields))


def completeness_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Per facility, week and tier-1 field: visits, filled and percent."""
    s = _store(spark, root)
    fields = tier_fields(s.report_fields, 1)
    return completeness.completeness_by_week(_clean_filled(s, fields), fields)


def completeness_by_patient_class(spark: SparkSession, root: str) -> DataFrame:
    """Per facility, patient class and reported field: completeness."""
    s = _store(spark, root)
    fields = tier_fields(s.report_fields)
    return completeness.completeness_by_patient_class(_clean_filled(s, fields), fields)


def statewide_field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per reported field over all facilities, with facilities below 50%."""
    s = _store(spark, root)
    fields = tier_fields(s.report_fields)
    return completeness.statewide_field_completeness(_clean_filled(s, fields), fields)


def facility_tier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and tier: mean completeness and rank within the tier."""
    s = _store(spark, root)
    return completeness.facility_tier_scores(_clean_filled(s, tier_fields(s.report_fields)), tier_layout(s.report_fields))


def never_filled_fields(spark: SparkSession, root: str) -> DataFrame:
    """Facility and field pairs that no clean visit fills."""
    s = _store(spark, root)
    fields = tier_fields(s.report_fields)
    return completeness.never_filled_fields(_clean_filled(s, fields), fields, _tiers_of(s.report_fields))


def placeholder_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per reported field and placeholder: rows and facilities using it."""
    s = _store(spark, root)
    return completeness.placeholder_usage(s.visits, tier_fields(s.report_fields))


def null_versus_placeholder(spark: SparkSession, root: str) -> DataFrame:
    """Per reported field: NULLs, placeholders, look-alikes and filled values."""
    s = _store(spark, root)
    return completeness.null_versus_placeholder(s.visits, tier_fields(s.report_fields))


# Race


def _codes(s: VisitStore) -> race.CodeTable:
    return race.CodeTable(s.race_labels)


def race_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: label shares, visit count and share of all visits."""
    s = _store(spark, root)
    return race.race_breakdown(_clean(s), _codes(s))


def race_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and race label: clean visits, long form."""
    s = _store(spark, root)
    return race.race_counts(_clean(s), _codes(s))


def race_count_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: clean visit counts for every label, zeros included."""
    s = _store(spark, root)
    return race.race_count_matrix(_clean(s), _codes(s))


def race_share_long(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and label: count, facility total and percent."""
    s = _store(spark, root)
    return race.race_share_long(_clean(s), _codes(s))


def facility_visit_share(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: clean visits and share of all clean visits."""
    return race.facility_visit_share(_clean(_store(spark, root)))


def decode_race_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per visit row: its race code list, piece count and label."""
    s = _store(spark, root)
    return race.decode_race(s.visits, _codes(s)).select(P.row_id, P.race, race.PIECES, race.LABEL)


def unmapped_race_codes(spark: SparkSession, root: str) -> DataFrame:
    """Race code lists that map to no label, with rows and facilities."""
    s = _store(spark, root)
    return race.unmapped_race_codes(s.visits, _codes(s))


def race_code_format_issues(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: Race_flat values by kind of format fault."""
    return race.race_code_format_issues(_store(spark, root).visits)


def multiracial_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Label combinations of multi-race visits, with visits and facilities."""
    s = _store(spark, root)
    return race.multiracial_combinations(_clean(s), _codes(s))


def statewide_race_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Race label distribution over all clean visits."""
    s = _store(spark, root)
    return race.statewide_race_distribution(_clean(s), _codes(s))


def race_mix_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly race label shares per facility."""
    s = _store(spark, root)
    return race.race_mix_by_week(_clean(s), _codes(s))


# Audits


def exact_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Surplus copies of whole records over the source fields."""
    return audit.exact_duplicate_count(_store(spark, root).visits, P.source_fields)


def duplicates_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: rows whose visit key occurs more than once."""
    return audit.duplicates_by_facility(_store(spark, root).visits)


def dedup_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Row counts through deduplication."""
    s = _store(spark, root)
    return audit.dedup_funnel(s.visits, s.policies, P.source_fields)


def survivors_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per rule group: duplicated rows in, survivors out."""
    s = _store(spark, root)
    return audit.survivors_by_rule(s.visits, s.policies)


def unlisted_facility_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per facility without a policy: the duplicated rows it loses."""
    s = _store(spark, root)
    return audit.unlisted_facility_losses(s.visits, s.policies)


def cross_facility_keys(spark: SparkSession, root: str) -> DataFrame:
    """Visit keys reported by two or more facilities."""
    return audit.cross_facility_keys(_store(spark, root).visits)


def duplicate_copy_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many keys occur once, twice and more."""
    return audit.duplicate_copy_histogram(_store(spark, root).visits)


def blank_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: rows with blank key parts, and the largest such group."""
    return audit.blank_key_report(_store(spark, root).visits)


def parse_visit_time(spark: SparkSession, root: str) -> DataFrame:
    """Per visit row: the parsed visit time and whether it is valid."""
    from visitlens.functions.expressions import parse_visit_time as parse

    v = _store(spark, root).visits
    t = parse(P.visit_time)
    return v.select(P.row_id, P.visit_time, t.alias("visit_time"), t.isNotNull().alias("valid"))


def invalid_visit_times(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: rows with unparseable visit times and an example."""
    return audit.invalid_visit_times(_store(spark, root).visits)


def facility_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Facility name and number pairs that are not one to one."""
    return audit.facility_identity_conflicts(_store(spark, root).visits)


def diagnosis_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and diagnosis code: clean visits and percent."""
    return audit.diagnosis_code_frequency(_clean(_store(spark, root)))


def daily_visit_volume(spark: SparkSession, root: str) -> DataFrame:
    """Clean visits per facility and visit day, by patient class."""
    return audit.daily_visit_volume(_clean(_store(spark, root)))


def late_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: arrival lag and late rows."""
    return audit.late_arrival_summary(_store(spark, root).visits)


def field_format_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and checked field: values that break the expected form."""
    return audit.field_format_violations(_store(spark, root).visits)


def oversized_text_values(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and free-text field: very long values and line breaks."""
    return audit.oversized_text_values(_store(spark, root).visits)


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write fit rows and set-aside rows apart; per row, the reasons and whether it passed."""
    from visitlens.plans import landing

    marked = audit.quarantine_reasons(_store(spark, root).visits)
    return landing.write_apart(spark, marked, _scratch(spark, "quarantine", root)).select(P.row_id, "reasons", "passed")


def policy_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and policy: duplicated rows each policy would keep."""
    return audit.policy_what_if(_store(spark, root).visits)


def facility_policy_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: policy or none, rows, and rows at risk without a policy."""
    s = _store(spark, root)
    return audit.facility_policy_coverage(s.visits, s.policies)


def facility_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per facility combining the main quality measures."""
    s = _store(spark, root)
    return audit.facility_scorecard(s.visits, s.policies, tier_layout(s.report_fields))


DEFAULT_AS_OF = date(2026, 5, 31)


def _scratch(spark: SparkSession, job: str, root: str) -> str:
    import hashlib

    from visitlens.session import state_path

    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return state_path(spark, f"{job}-{tag}")


# Versions of a visit


def consolidate_visits(spark: SparkSession, root: str) -> DataFrame:
    """One record per visit with each field's newest filled value."""
    from visitlens.operators import versions

    return versions.consolidate_visits(_store(spark, root).visits)


def duplicate_difference_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and field: how often repeated rows of one visit differ."""
    from visitlens.operators import versions

    return versions.duplicate_difference_profile(_store(spark, root).visits)


# Periods


def replay_daily_runs(spark: SparkSession, root: str, first_run: date = date(2026, 4, 1),
                      last_run: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Every past daily run on the rows that had arrived by then, beside the settled view."""
    from visitlens.operators import replay

    s = _store(spark, root)
    return replay.replay_daily_runs(s.visits, s.policies, tier_layout(s.report_fields), first_run, last_run, days)


def trailing_window(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, days: int = 30,
                    facilities: Sequence[str] | None = None) -> DataFrame:
    """Rows whose valid visit date lies in the trailing window."""
    from visitlens.operators import periods

    return periods.trailing_window(_store(spark, root).visits, as_of, days, facilities).select(P.row_id)


def trailing_window_completeness(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                                 days: int = 30) -> DataFrame:
    """Tier-1 completeness over the trailing window, deduplicated in the window."""
    from visitlens.operators import periods

    s = _store(spark, root)
    window = periods.trailing_window(s.visits, as_of, days)
    return completeness.tier_report(dedup.clean_visits(window, s.policies), tier_fields(s.report_fields, 1))


def completeness_window_change(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per facility and field: latest 30 days against the 30 days before."""
    from visitlens.operators import periods

    s = _store(spark, root)
    return periods.completeness_window_change(s.visits, s.policies, tier_fields(s.report_fields), as_of)


# History and order


def visit_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every received version of each visit per facility with its period."""
    from visitlens.operators import history

    return history.visit_version_history(_store(spark, root).visits)


def upsert_current_visits(spark: SparkSession, root: str) -> DataFrame:
    """Merge the extract into a stored current-visits table; its row ids."""
    from visitlens.plans import upsert

    s = _store(spark, root)
    return upsert.upsert(spark, s.visits, _scratch(spark, "current_visit_buckets", root)).select(P.row_id)


def ordered_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write the visits as CSV in extract order; each row's position in it."""
    from visitlens.operators import history
    from visitlens.plans import export

    visits = _store(spark, root).visits
    export.export_csv(spark, history.in_extract_order(visits), _scratch(spark, "ordered_extract_csv", root), compression="gzip")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    return history.ordered_extract(visits, partitions)


def transfer_paths(spark: SparkSession, root: str) -> DataFrame:
    """Facility paths of visits seen at several facilities, with counts."""
    from visitlens.operators import history

    return history.transfer_paths(_store(spark, root).visits)


# Batches and landed files


def batch_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch batch: claimed rows against stored and landed rows."""
    from visitlens.operators import batches

    s = _store(spark, root)
    return batches.batch_row_reconciliation(s.batches, s.visits, s.files)


def reloaded_batch_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per re-sent batch: rows that copy rows of earlier batches."""
    from visitlens.operators import batches

    s = _store(spark, root)
    return batches.reloaded_batch_overlap(s.batches, s.visits, P.source_fields)


def ingest_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the landed files' records and rejects as tables; the records as field maps."""
    from visitlens.plans import landing

    s = _store(spark, root)
    required = [*tier_fields(s.report_fields), P.facility, P.visit_time]
    return landing.ingest_files(spark, s.files, required, _scratch(spark, "landed", root))


def rejected_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Malformed records of the landed files, with the problem."""
    from visitlens.sources import landed

    return landed.rejected_records(_store(spark, root).files)


def validate_extract_headers(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: required header fields missing, and extra ones."""
    from visitlens.sources import landed

    s = _store(spark, root)
    required = [*tier_fields(s.report_fields), P.facility, P.visit_time]
    return landed.header_check(s.files, required)


def incremental_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Load landed batches exactly once into a visit store; per-batch report."""
    from visitlens.plans import incremental

    return incremental.load_landed_batches(spark, _store(spark, root), _scratch(spark, "visit_store", root))


def refresh_reports_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Add landed batches one by one; how each changed the clean visits and completeness of its facilities."""
    from visitlens.plans.live_reports import LiveReports

    s = _store(spark, root)
    reports = LiveReports(spark, _scratch(spark, "live_reports", root), s.policies, tier_layout(s.report_fields))
    reports.start(s.visits)
    reports.add_landed(s.files)
    return reports.history()


def snapshot_load_or_build(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot of stored and landed visits, built once and reused."""
    from visitlens.plans import snapshot

    s = _store(spark, root)
    snap, _ = snapshot.load_or_build(spark, s, _scratch(spark, "snapshot", root))
    return snapshot.as_field_map(snap)


def export_clean_visits_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write clean visits as CSV and return the read-back records."""
    from visitlens.plans import export

    s = _store(spark, root)
    clean = _clean(s)
    path = export.export_csv(spark, clean, _scratch(spark, "clean_visits_csv", root))
    return export.read_back(spark, clean, path)


def quality_run(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, days: int = 30,
                refresh: bool = False) -> DataFrame:
    """The whole batch job; one row per written output with its row count."""
    from visitlens.plans import quality_run as run

    return run.quality_run(spark, _store(spark, root), _scratch(spark, "quality_run", root), as_of, days, refresh)


# Streaming monitors


def _monitor(spark: SparkSession, root: str, name: str, merge, keys: Sequence[str] = ()) -> DataFrame | None:
    from visitlens.streaming import state as st

    base = _scratch(spark, name, root)
    table = st.KeyedState(spark, f"{base}/state", keys) if keys else st.CommittedState(spark, f"{base}/state")
    st.run_to_end(st.visit_stream(spark, root), lambda rows, batch: table.advance(rows, batch, merge), f"{base}/checkpoint")
    return table.current()


def stream_drop_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Stream the extract and pass each record once, dropping recent copies."""
    from visitlens.streaming import copies
    from visitlens.streaming import state as st

    base = _scratch(spark, "passed_rows", root)
    copy_filter = copies.CopyFilter(spark, base)
    st.run_to_end(st.visit_stream(spark, root), copy_filter.add, f"{base}/checkpoint")
    return copy_filter.passed().select(P.row_id)


def stream_hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and receive hour: rows and tier-1 completeness."""
    from visitlens.streaming import monitors

    tier1 = tier_fields(_store(spark, root).report_fields, 1)
    cur = _monitor(spark, root, "stream_hourly", monitors.merge_hourly(tier1))
    return monitors.hourly_report(cur, len(tier1))


def stream_feed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: periods of continuous sending split at six-hour gaps."""
    from visitlens.streaming import monitors

    cur = _monitor(spark, root, "stream_sessions", monitors.merge_sessions())
    return monitors.session_report(cur)


def stream_new_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per visit key seen twice or more: when it became duplicated."""
    from visitlens.streaming import monitors

    cur = _monitor(spark, root, "duplicate_key_buckets", monitors.merge_first_two(), P.key)
    return monitors.duplicate_key_report(cur)


# Graphs


def facility_transfer_graph(spark: SparkSession, root: str) -> DataFrame:
    """Facility pairs sharing visit keys, with the shared key count."""
    from visitlens.operators import graph

    return graph.facility_transfer_graph(_store(spark, root).visits)


def transfer_network_groups(spark: SparkSession, root: str) -> DataFrame:
    """Facilities connected by at least five shared keys, grouped."""
    from visitlens.operators import graph

    return graph.transfer_network_groups(_store(spark, root).visits)


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per visit row: its person cluster through shared ids and record numbers."""
    from visitlens.operators import graph

    return graph.patient_identity_clusters(_store(spark, root).visits)


# Approximate summaries and sampling


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: clean visits and approximately distinct patients."""
    from visitlens.operators import approx

    return approx.approx_distinct_patients(_clean(_store(spark, root)))


def approx_field_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Per reported field: filled values and approximately distinct values."""
    from visitlens.operators import approx

    s = _store(spark, root)
    return approx.approx_field_cardinality(s.visits, tier_fields(s.report_fields))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: approximate median, p90 and p99 of arrival lag."""
    from visitlens.operators import approx

    return approx.approx_lag_quantiles(_store(spark, root).visits)


def approx_top_chief_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: the twenty most frequent normalised chief complaints."""
    from visitlens.operators import approx

    return approx.top_chief_complaints(_clean(_store(spark, root)), 20)


def review_sample(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """About one percent of clean visits per facility, at least five."""
    from visitlens.operators import approx

    return approx.review_sample(_clean(_store(spark, root)), seed).select(P.row_id, P.facility)


def feed_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Facility-days far from the facility's weekday volume or completeness."""
    from visitlens.operators import anomaly

    s = _store(spark, root)
    return anomaly.feed_anomaly_alerts(s.visits, tier_fields(s.report_fields, 1))


# Links between records and changes in what facilities send


def probabilistic_duplicate_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of visit records that may be one visit although their keys differ, with their probability."""
    from visitlens.operators import linkage

    return linkage.linked_visits(_store(spark, root).visits)


def downtime_visit_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each visit entered by hand during downtime with its row of the regular feed, if it has one."""
    from visitlens.operators import linkage

    s = _store(spark, root)
    return linkage.match_entries(s.downtime_visits, s.visits)


def fields_missing_together(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and pair of reported fields: how strongly they go missing on the same visits."""
    from visitlens.operators import patterns

    s = _store(spark, root)
    fields = tier_fields(s.report_fields)
    return patterns.fields_missing_together(_clean_filled(s, fields), fields)


def value_mix_change(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per facility and reported field: how far its values moved between two 30-day periods."""
    from visitlens.operators import patterns

    s = _store(spark, root)
    fields = tier_fields(s.report_fields)
    needed = list(dict.fromkeys([P.row_id, P.facility, *P.key, P.visit_time, P.diagnosis]))
    visits = s.visits.select(*needed, *[F.col(f"`{f}`") for f in fields if f not in needed])
    short = patterns.short_texts(visits, [f for f in fields if f not in needed])
    clean = packed(short, needed, lambda rows: dedup.clean_visits(rows, s.policies))
    return patterns.value_mix_change(clean, fields, as_of)


def rolling_distinct_patients(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per facility and day: distinct patients of the period that ends then, from stored daily sketches."""
    from visitlens.plans.patient_counts import PatientCounts

    counts = PatientCounts(spark, _scratch(spark, "patient_counts", root))
    counts.add(_store(spark, root).visits)
    return counts.rolling(days)
