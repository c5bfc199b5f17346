"""Reference SQL for the streaming results, which must equal batch results."""

from vaxlake.plans.masters import CHILD_IMMUNIZATION_SQL, CHILD_MASTER_SQL

STREAM_CHILD_IMMUNIZATION_SQL = CHILD_IMMUNIZATION_SQL
STREAM_CHILD_MASTER_SQL = CHILD_MASTER_SQL
STREAM_DEDUP_DOSES_SQL = "SELECT DISTINCT * FROM child_vaccination"
STREAM_DOSES_PER_DAY_SQL = """
SELECT facility_id, date_of_vaccination, count(DISTINCT immunization_id) AS doses
FROM child_vaccination WHERE date_of_vaccination IS NOT NULL GROUP BY 1, 2
"""
STREAM_CHANGE_CAPTURE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rch_id_child ORDER BY update_ts DESC NULLS LAST) AS rn
  FROM delivery_outcome)
WHERE rn = 1
"""
