"""Queries that ingest archived raw lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.plans import ingest
from tallycast.queries.inputs import COUNT_SQL
from tallycast.sources.tables import table_path
from tallycast.workspace import new_temp_path

JSON_NUMBER_TYPES_SQL = "['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL']"


def offense_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw offense CSV lines, quarantining invalid ones with a rejection reason."""
    return ingest.ingest_offenses(
        spark, table_path(data_dir, "offense_lines"), new_temp_path(spark, "offenses")
    )


OFFENSE_FIELDS_SQL = """
offense_fields AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){6}') THEN [
               nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1)
           ] END AS fields,
           try_strptime(fields[4], ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %I:%M:%S %p']) AS time
    FROM offense_lines WHERE NOT starts_with(line, 'OFFENSE_ID,')
)"""

TYPED_OFFENSES_SQL = f"""
WITH {OFFENSE_FIELDS_SQL},
checked AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'bad_shape'
                   WHEN fields[4] IS NOT NULL AND time IS NULL THEN 'bad_date'
                   WHEN false IN [regexp_full_match(fields[k], '[0-9]{{1,18}}') FOR k IN [1, 2, 5]] THEN 'bad_id'
                   ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS good
    FROM offense_fields
)
SELECT line_id, status, good[1]::BIGINT AS offense_id, good[2]::BIGINT AS incident_id,
       good[3] AS offense_category_id, CASE WHEN status = 'ok' THEN time END AS reported_date,
       good[5]::BIGINT AS precinct_id, good[6] AS incident_address
FROM checked
"""


def series_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON Lines series records, whose counts may be strings or numbers."""
    return ingest.ingest_records(
        spark, table_path(data_dir, "record_lines"), new_temp_path(spark, "records")
    )


TYPED_RECORDS_SQL = f"""
WITH checked AS (
    SELECT line_id, split_part(file_name, '/', 1) AS channel, CASE WHEN json_valid(line) THEN line::JSON END AS j,
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(j, '$.series') IS DISTINCT FROM 'VARCHAR' THEN 'no_series'
                WHEN json_type(j, '$.target') IS DISTINCT FROM 'ARRAY' THEN 'no_target'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN j END AS good
    FROM record_lines
)
SELECT line_id, channel, status, good ->> 'series' AS series,
       CASE WHEN json_type(good, '$.start') = 'VARCHAR' THEN good ->> 'start' END AS start,
       [CASE WHEN json_type(x) IN {JSON_NUMBER_TYPES_SQL} OR regexp_full_match(x ->> '$', {COUNT_SQL})
             THEN (x ->> '$')::DOUBLE END FOR x IN json_extract(good, '$.target[*]')] AS target
FROM checked
"""


def forecast_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scoring service's completed JSON Lines output, accepting any set of quantiles."""
    return ingest.ingest_forecasts(
        spark, table_path(data_dir, "scoring_lines"), new_temp_path(spark, "forecasts")
    )


SCORED_LISTS_SQL = f"""
scored_lists AS (
    SELECT line_id, quantile, j ->> 'series' AS series, json_extract(j, '/quantiles/' || quantile) AS member,
           CASE WHEN json_type(member) = 'ARRAY' AND list_has_all({JSON_NUMBER_TYPES_SQL}, json_type(member, '$[*]'))
                THEN member::DOUBLE[] END AS forecast
    FROM (SELECT line_id, CASE WHEN json_valid(line) THEN line::JSON END AS j,
                 unnest(json_keys(j, '$.quantiles')) AS quantile
          FROM scoring_lines WHERE ends_with(file_name, 'json.out'))
    WHERE json_type(j, '$.series') = 'VARCHAR'
)"""

TYPED_FORECASTS_SQL = f"""
WITH {SCORED_LISTS_SQL}
SELECT line_id, quantile, series, len(forecast)::INT AS n_steps, forecast FROM scored_lists
QUALIFY bool_and(forecast IS NOT NULL) OVER (PARTITION BY line_id)
"""
