"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding one ``<table>.parquet`` per source and
control table.  Read-only jobs return a lazy DataFrame.  Jobs that write
(loads, pulls, publishing, merges, streams) do so under a fresh folder of
their own inside the cluster's shared ``spark.checkpoint.dir`` and return
what they read back from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.rules import utc_text_to_timestamp
from vaxlake.operators.marks import latest_run as _latest_run
from vaxlake.operators.marks import latest_run_id, recent_changes as _recent_changes
from vaxlake.operators.newest import merge_into
from vaxlake.plans import audit, children, control, dependencies, dropout, estimates, identity, ingest, masters, postings, publish, reconcile, reports, schedule
from vaxlake.plans import ranges as read_ranges
from vaxlake.plans.ingest import Lake
from vaxlake.sources.lake import current_version, lake_append, land_batch, new_run_dir, new_run_id, read_published, read_version
from vaxlake.sources.registry import SOURCE_ORDER, read_source, read_table, table_path
from vaxlake.streaming import pipelines, reminders


def _src(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, data_dir, name)


def _sources(spark: SparkSession, data_dir: str, names=SOURCE_ORDER) -> dict[str, DataFrame]:
    return {n: _src(spark, data_dir, n) for n in names}


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(new_run_dir(spark, label))


# ------------------------------------------------------------ published tables


def mother_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couples joined with pregnancies: the intermediate mother table, stored as raw mother_master."""
    lake = _lake(spark, "mother-base")
    load_id = new_run_id()
    ingest.land_mother_base(spark, _sources(spark, data_dir, ("eligible_couple", "pregnant_women")), lake, load_id)
    return ingest.read_landed(spark, lake, "mother_master", load_id)


def _published(spark: SparkSession, data_dir: str, table: str, sources: tuple[str, ...], lake: Lake | None, run_id: str | None = None) -> DataFrame:
    """Publish one table with its audit row, if it has one; returns the table's current rows.

    Without a ``lake`` it goes to a new one; without a ``run_id`` the audit row names the new version.
    An empty result leaves the table as it was.
    """
    lake, version = lake or _lake(spark, "publish"), new_run_id()
    publish.publish_tables(spark, _sources(spark, data_dir, sources), lake, run_id or version, [table], version)
    path = lake.published(table)
    return read_version(spark, path, current_version(spark, path) or version)


def mother_master(spark: SparkSession, data_dir: str, lake: Lake | None = None, run_id: str | None = None) -> DataFrame:
    """Publish the cleansed mother master, one row per (mother, child)."""
    return _published(spark, data_dir, "nrp_mother_master", ("eligible_couple", "pregnant_women", "delivery_outcome"), lake, run_id)


def mother_master_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed mother master without the per-child repeats."""
    return masters.mother_master(
        _src(spark, data_dir, "eligible_couple"),
        _src(spark, data_dir, "pregnant_women"),
        _src(spark, data_dir, "delivery_outcome"),
        fan_out=False,
    )


def child_master(spark: SparkSession, data_dir: str, lake: Lake | None = None, run_id: str | None = None) -> DataFrame:
    """Cleansed child master from delivery outcomes."""
    return _published(spark, data_dir, "nrp_child_master", ("delivery_outcome",), lake, run_id)


def anm_master(spark: SparkSession, data_dir: str, lake: Lake | None = None, run_id: str | None = None) -> DataFrame:
    """Cleansed ANM worker master: formatted birth dates, stripped phone prefixes, cleaned names."""
    return _published(spark, data_dir, "nrp_anm_master", ("anm_details",), lake, run_id)


def asha_master(spark: SparkSession, data_dir: str, lake: Lake | None = None, run_id: str | None = None) -> DataFrame:
    """Cleansed ASHA worker master: formatted birth dates, stripped phone prefixes, cleaned names."""
    return _published(spark, data_dir, "nrp_asha_master", ("asha_details",), lake, run_id)


def anm_facility_mapping(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Distinct postings of ANM workers to (state-prefixed) facilities."""
    return _published(spark, data_dir, "nrp_anm_facility_mapping", ("anm_details",), lake)


def asha_facility_mapping(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Distinct postings of ASHA workers to (state-prefixed) facilities."""
    return _published(spark, data_dir, "nrp_asha_facility_mapping", ("asha_details",), lake)


def facility_master(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Facility master with state-prefixed ids and the state name."""
    return _published(spark, data_dir, "nrp_facility_master", ("facility_details",), lake)


def vaccine_stock(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Vaccine batch stock with issue and expiry dates as display text."""
    return _published(spark, data_dir, "nrp_vaccine_stock", ("vaccine_details",), lake)


def vaccine_master(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Vaccine master with renamed dosage and the fixed BCG maximum delay."""
    return _published(spark, data_dir, "nrp_vaccine_master", ("vaccine_details",), lake)


def child_immunization(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Immunization fact: every dose row with prefixed facility id and display date."""
    return _published(spark, data_dir, "nrp_child_immunization", ("child_vaccination",), lake)


def date_dimension(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Date dimension: one row per observed vaccination date."""
    return _published(spark, data_dir, "nrp_date", ("child_vaccination",), lake)


def immunization_with_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immunization fact keyed to the date dimension through its display date."""
    return masters.immunization_with_date_key(_src(spark, data_dir, "child_vaccination"))


# ------------------------------------------------------------------- reports


def doses_by_facility_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly doses and children per facility and vaccine."""
    return reports.doses_by_facility_month(_src(spark, data_dir, "child_vaccination"))


def cumulative_doses_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of doses per facility, month by month."""
    return reports.cumulative_doses_by_facility(_src(spark, data_dir, "child_vaccination"))


def asha_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses, children and first/last dose date per ASHA worker."""
    return reports.asha_caseload(_src(spark, data_dir, "child_vaccination"))


def late_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses entered more than 30 days after they were given, per facility and entry year."""
    return reports.late_entry_report(_src(spark, data_dir, "child_vaccination"))


def duplicate_dose_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses typed in more than once under different record ids."""
    return reports.duplicate_dose_entries(_src(spark, data_dir, "child_vaccination"))


def children_without_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered children with no immunization record."""
    return reports.children_without_doses(
        _src(spark, data_dir, "delivery_outcome"), _src(spark, data_dir, "child_vaccination")
    )


def orphan_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose records pointing to an unknown child or vaccine."""
    return reports.orphan_doses(
        _src(spark, data_dir, "child_vaccination"),
        _src(spark, data_dir, "delivery_outcome"),
        _src(spark, data_dir, "vaccine_details"),
    )


def couples_without_pregnancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered women with no pregnancy on record."""
    return reports.couples_without_pregnancy(
        _src(spark, data_dir, "eligible_couple"), _src(spark, data_dir, "pregnant_women")
    )


def expired_batch_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses given from a batch after its expiry or before its issue date."""
    return reports.expired_batch_use(
        _src(spark, data_dir, "child_vaccination"), _src(spark, data_dir, "vaccine_details")
    )


def vaccine_stock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses per vaccine batch and facility, first and last use, and doses given after expiry."""
    return reports.vaccine_stock_usage(_src(spark, data_dir, "child_vaccination"), _src(spark, data_dir, "vaccine_details"))


def possible_duplicate_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children sharing mother, birth date and sex: twins or duplicate registrations."""
    return reports.possible_duplicate_children(_src(spark, data_dir, "delivery_outcome"))


def children_per_mother(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many mothers have one, two, three or more registered children."""
    return reports.children_per_mother(_src(spark, data_dir, "delivery_outcome"))


def worker_posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered posting history of each ANM worker with successor dates."""
    return reports.worker_posting_history(_src(spark, data_dir, "anm_details"), "anm")


def birth_registration_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from birth to registration by delivery facility type."""
    return reports.birth_registration_delay(
        _src(spark, data_dir, "delivery_outcome"), _src(spark, data_dir, "facility_details")
    )


def low_birth_weight_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of weighed newborns under 2.5 kg per facility and birth year."""
    return reports.low_birth_weight_rate(_src(spark, data_dir, "delivery_outcome"))


def sex_ratio_at_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Girls per thousand boys born, by birth year, after sex recoding."""
    return reports.sex_ratio_at_birth(_src(spark, data_dir, "delivery_outcome"))


def age_at_dose_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile age in days at each vaccine's doses."""
    return reports.age_at_dose_percentiles(
        _src(spark, data_dir, "child_vaccination"), _src(spark, data_dir, "delivery_outcome")
    )


def monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of new couples, pregnancies and births."""
    return reports.monthly_registrations(
        _src(spark, data_dir, "eligible_couple"),
        _src(spark, data_dir, "pregnant_women"),
        _src(spark, data_dir, "delivery_outcome"),
    )


def immunization_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each birth year's children who received each vaccine."""
    return reports.immunization_coverage(
        _src(spark, data_dir, "delivery_outcome"),
        _src(spark, data_dir, "child_vaccination"),
        _src(spark, data_dir, "vaccine_details"),
    )


def penta_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility, children who started the pentavalent series but missed its third dose."""
    return reports.penta_dropout(
        _src(spark, data_dir, "child_vaccination"),
        _src(spark, data_dir, "delivery_outcome"),
        _src(spark, data_dir, "vaccine_details"),
    )


def vaccine_batch_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches expired, expiring within 90 days and valid per vaccine at a date."""
    return reports.vaccine_batch_expiry(_src(spark, data_dir, "vaccine_details"))


def facility_rank_in_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten facilities by doses within each district."""
    return reports.facility_rank_in_district(
        _src(spark, data_dir, "child_vaccination"), _src(spark, data_dir, "facility_details")
    )


def facility_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose totals rolled up from facility to block, district and state."""
    return reports.facility_rollup(
        _src(spark, data_dir, "child_vaccination"), _src(spark, data_dir, "facility_details")
    )


# ----------------------------------------------------------- control reports


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's current mark, size and rows with no change time."""
    return control.high_water_marks(_sources(spark, data_dir))


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last stored checkpoint of each table in the loader's checkpoint log."""
    return control.checkpoint_report(read_table(spark, data_dir, "dag_inf"))


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run of the run log."""
    return _latest_run(read_table(spark, data_dir, "dag_log"))


def recent_changes(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2020, 6, 30), days: int = 1) -> DataFrame:
    """Dose rows changed since the start of the day before ``as_of``."""
    return _recent_changes(_src(spark, data_dir, "child_vaccination"), as_of, days)


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns, NULL keys and repeated rows of every source."""
    return control.source_validation({n: read_table(spark, data_dir, n) for n in SOURCE_ORDER})


def column_dependencies(spark: SparkSession, data_dir: str, max_columns: int = 2) -> DataFrame:
    """Which columns of each source determine others: the keys that nobody declared."""
    return dependencies.column_dependencies(spark, {t: read_table(spark, data_dir, t) for t in SOURCE_ORDER}, max_columns)


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values each cleansing check flags, per table and column."""
    return control.data_quality_scorecard(
        _sources(spark, data_dir, ("eligible_couple", "delivery_outcome", "asha_details", "anm_details"))
    )


def repair_audit(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the four person masters, then count the values their repairs changed, labelled with the latest run id."""
    srcs = _sources(spark, data_dir, ("delivery_outcome", "anm_details", "asha_details", "eligible_couple", "pregnant_women"))
    lake, run_id = lake or _lake(spark, "repair-audit"), latest_run_id(read_table(spark, data_dir, "dag_log"))
    publish.publish_tables(spark, srcs, lake, run_id, publish.AUDITED_NAMES)
    rows = publish.read_audit(spark, lake).where(F.col("Data_Pull_ID") == (run_id or "unknown"))
    return rows.withColumn("Data_Pull_ID", F.lit(run_id).cast("string"))


def name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with flagged special characters per person master, labelled with the latest run id."""
    srcs = _sources(spark, data_dir, ("delivery_outcome", "anm_details", "asha_details", "eligible_couple", "pregnant_women"))
    return audit.audit_rows(audit.name_checks(srcs), latest_run_id(read_table(spark, data_dir, "dag_log")))


def run_log_append(
    spark: SparkSession,
    data_dir: str,
    job: str = "child_master",
    as_of: _dt.datetime = _dt.datetime(2020, 6, 30, 23, 30, tzinfo=_dt.timezone.utc),
) -> DataFrame:
    """Record a run in a copy of the run log; returns the whole log after the append."""
    lake = _lake(spark, "run-log")
    lake_append(read_table(spark, data_dir, "dag_log"), lake.run_log)
    control.run_log_append(spark, lake.run_log, job, as_of)
    return spark.read.parquet(lake.run_log)


# ----------------------------------------------------------------- ingestion


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all eight sources whole under one load id; report rows landed per table."""
    lake = _lake(spark, "full-load")
    return ingest.full_load(spark, _sources(spark, data_dir), lake, new_run_id())


def initial_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """First pull of the dose table into an empty lake; returns the landed rows."""
    lake = _lake(spark, "initial-pull")
    pull_id = ingest.pull_session(spark, _sources(spark, data_dir, ("child_vaccination",)),
                                  lake, tables=["child_vaccination"])
    return _landed_doses(spark, data_dir, lake, pull_id)


def _landed_doses(spark: SparkSession, data_dir: str, lake: Lake, pull_id: str) -> DataFrame:
    """Dose rows that a pull landed; none if it had nothing to land."""
    try:
        return ingest.read_landed(spark, lake, "child_vaccination", pull_id)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], _src(spark, data_dir, "child_vaccination").schema)


def incremental_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull dose rows changed since the stored checkpoint; returns the landed rows."""
    lake = _lake(spark, "incremental-pull")
    ingest.seed_checkpoints(spark, lake, read_table(spark, data_dir, "dag_inf"))
    pull_id = ingest.pull_session(spark, _sources(spark, data_dir, ("child_vaccination",)),
                                  lake, tables=["child_vaccination"])
    return _landed_doses(spark, data_dir, lake, pull_id)


def pull_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pull session over all eight sources; returns its statistics rows."""
    lake = _lake(spark, "pull-session")
    ingest.seed_checkpoints(spark, lake, read_table(spark, data_dir, "dag_inf"))
    pull_id = ingest.pull_session(spark, _sources(spark, data_dir), lake)
    return ingest.pull_statistics(spark, lake, pull_id)


def pull_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull all sources, then land the rows that the pull's time rules passed over; counts before the repair."""
    lake, sources = _lake(spark, "reconcile"), _sources(spark, data_dir)
    ingest.pull_session(spark, sources, lake)
    found = reconcile.reconcile(spark, sources, lake)
    left = reconcile.reconcile(spark, sources, lake).where("missing_rows > 0").select("tablename").collect()
    if left:
        raise RuntimeError(f"rows are still missing after the repair: {[r.tablename for r in left]}")
    return found


def balanced_read_ranges(spark: SparkSession, data_dir: str, ranges: int = 8) -> DataFrame:
    """Load every source in change-time ranges of about equal size; the ranges with their rows."""
    return read_ranges.load_by_ranges(spark, _sources(spark, data_dir), _lake(spark, "ranges"), new_run_id(), ranges)


# ------------------------------------------------------------ children and doses


def merge_duplicate_mothers(spark: SparkSession, data_dir: str, max_size: int = 4) -> DataFrame:
    """One record for all registrations of a woman; her pregnancies and deliveries land anew under its id."""
    lake, load_id, srcs = _lake(spark, "merge-mothers"), new_run_id(), _sources(spark, data_dir, ("eligible_couple", "pregnant_women", "delivery_outcome"))
    survivors = identity.surviving_ids(identity.mother_identity_clusters(srcs["eligible_couple"]), max_size).checkpoint()
    for table in ("pregnant_women", "delivery_outcome"):
        land_batch(identity.under_survivors(srcs[table], survivors), lake.raw(table), load_id)
        srcs[table] = ingest.read_landed(spark, lake, table, load_id)
    return identity.merged_mothers(srcs["eligible_couple"], survivors, srcs["pregnant_women"], srcs["delivery_outcome"])


def dose_posting_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dose with the facilities where its workers were posted on that day."""
    return postings.dose_posting_in_force(*_sources(spark, data_dir, ("child_vaccination", "anm_details", "asha_details")).values())


def child_health_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per child with its dose history, stored for look-up by child."""
    srcs, path = _sources(spark, data_dir, ("delivery_outcome", "child_vaccination")), _lake(spark, "cards").published("child_health_cards")
    cards = children.child_health_cards(*srcs.values(), read_table(spark, data_dir, "vaccine_schedule"))
    children.write_cards(cards, path)
    return spark.read.parquet(path).select(cards.columns)


def vaccination_due_list(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2020, 6, 30), ahead: int = 30) -> DataFrame:
    """Doses that children are due or overdue for and may still get, with the mother's worker and phone."""
    srcs = _sources(spark, data_dir, ("delivery_outcome", "child_vaccination", "eligible_couple"))
    schedule_table = read_table(spark, data_dir, "vaccine_schedule")
    return children.vaccination_due_list(srcs["delivery_outcome"], srcs["child_vaccination"], schedule_table, srcs["eligible_couple"], as_of, ahead)


def deidentified_extract(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Child records without identities, each kind of child at least ``k`` times."""
    return children.deidentified_extract(*_sources(spark, data_dir, ("delivery_outcome", "child_vaccination", "facility_details")).values(), k)


# ---------------------------------------------------------------- publishing


def publish_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eleven tables and the repair audit; returns rows per published table."""
    lake = _lake(spark, "publish")
    run_id = latest_run_id(read_table(spark, data_dir, "dag_log"))
    return publish.publish_all(spark, _sources(spark, data_dir), lake, run_id)


def facility_dimension_append(
    spark: SparkSession, data_dir: str, first_cutoff: _dt.datetime = _dt.datetime(2018, 1, 1, tzinfo=_dt.timezone.utc)
) -> DataFrame:
    """Accumulate the facility dimension: a run over facilities created before the cutoff, then a catch-up run (repeated, appending nothing)."""
    lake = _lake(spark, "facility-dimension")
    path = lake.published("nrp_facility_dimension")
    facilities = _src(spark, data_dir, "facility_details")
    early = facilities.filter(F.col("create_ts") < F.lit(first_cutoff))
    publish.dimension_append(spark, masters.facility_master(early), path, "facility_id")
    publish.dimension_append(spark, masters.facility_master(facilities), path, "facility_id")
    repeated = publish.dimension_append(spark, masters.facility_master(facilities), path, "facility_id")
    if repeated:
        raise RuntimeError(f"a repeated catch-up run appended {repeated} facilities")
    return spark.read.parquet(path)


def date_dimension_append(
    spark: SparkSession, data_dir: str, first_cutoff: _dt.datetime = _dt.datetime(2019, 1, 1, tzinfo=_dt.timezone.utc)
) -> DataFrame:
    """Accumulate the date dimension: a run over doses entered before the cutoff, then a catch-up run (repeated, appending nothing)."""
    lake = _lake(spark, "date-dimension")
    path = lake.published("nrp_date_dimension")
    doses = _src(spark, data_dir, "child_vaccination")
    early = doses.filter(F.col("create_ts") < F.lit(first_cutoff))
    publish.dimension_append(spark, masters.date_dimension(early), path, "date_of_vaccination")
    publish.dimension_append(spark, masters.date_dimension(doses), path, "date_of_vaccination")
    repeated = publish.dimension_append(spark, masters.date_dimension(doses), path, "date_of_vaccination")
    if repeated:
        raise RuntimeError(f"a repeated catch-up run appended {repeated} dates")
    return spark.read.parquet(path)


def current_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the couple table as change batches cut at its checkpoints; merge each by key.

    Batches are the rows changed up to the first checkpoint (plus rows with
    no change time), between consecutive checkpoints, and after the last.
    """
    lake = _lake(spark, "current-state")
    path = lake.published("eligible_couple_current")
    couples = _src(spark, data_dir, "eligible_couple")
    dag_inf = read_table(spark, data_dir, "dag_inf")
    cuts = sorted(
        {
            r["c"]
            for r in dag_inf.filter(F.col("tablename") == "eligible_couple")
            .select(utc_text_to_timestamp("ts").alias("c"))
            .distinct()
            .collect()
            if r["c"] is not None
        }
    )
    ts = F.col("update_ts")
    lo = None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > F.lit(lo))
        if hi is not None:
            cond = cond & (ts <= F.lit(hi))
        if lo is None:
            cond = cond | ts.isNull()
        merge_into(spark, couples.filter(cond), path, "rch_id_women")
        lo = hi
    return read_published(spark, path)


# ------------------------------------------------------ identity and estimates


def mother_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations of the same woman linked through shared mobile or Aadhaar numbers."""
    return identity.mother_identity_clusters(_src(spark, data_dir, "eligible_couple"))


def sibling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children grouped as siblings once duplicate mother registrations are merged."""
    return identity.sibling_groups(_src(spark, data_dir, "delivery_outcome"), _src(spark, data_dir, "eligible_couple"))


def approx_children_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct children (HyperLogLog) and exact dose rows per facility."""
    return estimates.approx_children_per_facility(_src(spark, data_dir, "child_vaccination"))


def approx_birth_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile birth weight per birth year."""
    return estimates.approx_birth_weight_quantiles(_src(spark, data_dir, "delivery_outcome"))


def approx_top_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty facilities recording the most dose rows."""
    return estimates.approx_top_facilities(_src(spark, data_dir, "child_vaccination"))


def audit_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible random sample of child master rows for field verification."""
    return estimates.audit_sample(_src(spark, data_dir, "delivery_outcome"), fraction, seed)


# ----------------------------------------------------------------- streaming


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = _src(spark, data_dir, name).schema
    return pipelines.stream_table(spark, table_path(data_dir, name), schema)


def stream_child_immunization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The immunization fact maintained from a stream of dose rows."""
    lake = _lake(spark, "stream-immunization")
    out, ck = f"{lake.root}/out", f"{lake.root}/checkpoint"
    pipelines.run(pipelines.immunization_stream(_stream(spark, data_dir, "child_vaccination"), out, ck))
    return spark.read.parquet(out)


def stream_child_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed child master maintained from a stream of delivery rows."""
    lake = _lake(spark, "stream-child-master")
    out, ck = f"{lake.root}/out", f"{lake.root}/checkpoint"
    pipelines.run(pipelines.child_master_stream(_stream(spark, data_dir, "delivery_outcome"), out, ck))
    return spark.read.parquet(out)


def stream_dedup_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose records from a stream, each record id delivered once."""
    lake = _lake(spark, "stream-dedup")
    out, ck = f"{lake.root}/out", f"{lake.root}/checkpoint"
    pipelines.run(pipelines.dedup_doses_stream(_stream(spark, data_dir, "child_vaccination"), out, ck))
    return spark.read.parquet(out)


def stream_doses_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily dose counts per facility from a stream of dose rows."""
    lake = _lake(spark, "stream-per-day")
    table, ck = f"{lake.root}/doses_per_day", f"{lake.root}/checkpoint"
    pipelines.run(pipelines.doses_per_day_stream(_stream(spark, data_dir, "child_vaccination"), table, ck))
    return pipelines.read_doses_per_day(spark, table)


def stream_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of delivery records kept from a stream of their versions."""
    lake = _lake(spark, "stream-cdc")
    table, ck = f"{lake.root}/child_details_current", f"{lake.root}/checkpoint"
    pipelines.run(pipelines.change_capture_stream(spark, _stream(spark, data_dir, "delivery_outcome"), table, ck, "rch_id_child"))
    return read_published(spark, table)


def stream_missed_dose_reminders(spark: SparkSession, data_dir: str, grace: int = 30, as_of: _dt.date = _dt.date(2020, 6, 30)) -> DataFrame:
    """Reminders for doses not entered within ``grace`` days after they were due, sent while doses stream in."""
    root = _lake(spark, "reminders").root
    ages = reports.bounded_rows(reminders.reminder_ages(read_table(spark, data_dir, "vaccine_schedule"), grace))
    reminders.tick(spark, f"{root}/ticks", as_of)
    ticks = pipelines.stream_table(spark, f"{root}/ticks", reminders.TICK_SCHEMA)
    pipelines.run(reminders.reminder_stream(_stream(spark, data_dir, "delivery_outcome"), _stream(spark, data_dir, "child_vaccination"), ticks, ages, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(reminders.REMINDER_SCHEMA).parquet(f"{root}/out")


# ------------------------------------------------------------------ schedule


def dose_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vaccine, doses given early, within the allowed delay after the due age, or late."""
    return schedule.dose_timeliness(
        _src(spark, data_dir, "child_vaccination"),
        _src(spark, data_dir, "delivery_outcome"),
        _src(spark, data_dir, "vaccine_details"),
    )


def full_immunization_status(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2020, 6, 30)) -> DataFrame:
    """Per child, whether all vaccines due before the first birthday were received."""
    return schedule.full_immunization_status(
        _src(spark, data_dir, "delivery_outcome"),
        _src(spark, data_dir, "child_vaccination"),
        _src(spark, data_dir, "vaccine_details"),
        as_of,
    )


def full_immunization_coverage(
    spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2020, 6, 30)
) -> DataFrame:
    """Per facility and birth year, the share of children past their first birthday fully immunized by it."""
    return schedule.full_immunization_coverage(full_immunization_status(spark, data_dir, as_of))


def dose_dropout_model(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2020, 6, 30)) -> DataFrame:
    """Each child's next scheduled dose scored by the risk of it being missed."""
    return dropout.next_dose_risk(
        _src(spark, data_dir, "child_vaccination"),
        _src(spark, data_dir, "delivery_outcome"),
        _src(spark, data_dir, "vaccine_details"),
        as_of,
    )
