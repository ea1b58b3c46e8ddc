"""DuckDB reference queries for CSV ingestion, used to verify the jobs in tests."""

from claimwright.schemas import CLAIMS, COSTS, DIAGNOSES, PROVIDERS, Dataset

LANDING_LINES = r"""
SELECT dataset, file_name, received_at, header,
       [nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),')] AS fields
FROM (
  SELECT dataset, file_name, received_at, string_split(lines[1], ',') AS header,
         unnest(lines[2:]) AS line
  FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM landing_files)
) WHERE regexp_matches(line, '\S')"""

INTEGER_PATTERN = "' *[+-]?[0-9]+ *'"
DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *'"


def delivered(dataset: Dataset, lineage_columns: str) -> str:
    """Build SQL that casts a dataset's CSV rows to its schema and appends `lineage_columns`."""
    patterns = {"integer": INTEGER_PATTERN, "double": DECIMAL_PATTERN}
    columns = []
    for position, field in enumerate(dataset.schema, start=1):
        value_expr = f"fields[{position}]"
        type_name = field.dataType.typeName()
        if type_name in patterns:
            matches_pattern = f"regexp_full_match({value_expr}, {patterns[type_name]})"
            value_expr = f"CASE WHEN {matches_pattern} THEN try_cast({value_expr} AS {type_name}) END"
        columns.append(f"{value_expr} AS {field.name}")
    return f"""
    SELECT {", ".join(columns)}, {lineage_columns}
    FROM ({LANDING_LINES}) WHERE dataset = '{dataset.folder}'"""


RAW_LINEAGE_COLUMNS = "file_name AS _source_file, 'bronze' AS _source_layer, dataset = 'claims' AS _is_phi"

LANDING_CLAIMS = delivered(CLAIMS, RAW_LINEAGE_COLUMNS)
LANDING_PROVIDERS = delivered(PROVIDERS, RAW_LINEAGE_COLUMNS)
LANDING_DIAGNOSES = delivered(DIAGNOSES, RAW_LINEAGE_COLUMNS)
LANDING_COSTS = delivered(COSTS, RAW_LINEAGE_COLUMNS)

INFERRED_COLUMNS = f"""
SELECT dataset, column_name, ordinal::INT AS ordinal,
       CASE WHEN bool_and(regexp_full_match(field, {INTEGER_PATTERN})) THEN 'integer'
            WHEN bool_and(regexp_full_match(field, {DECIMAL_PATTERN})) THEN 'double'
            WHEN bool_and(field = coalesce(try_cast(field AS DATE)::TEXT, '')) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(*) AS row_count, count(*) - count(field) AS null_count,
       count(DISTINCT file_name) AS source_files
FROM (
  SELECT dataset, file_name, unnest(header) AS column_name, unnest(fields[:len(header)]) AS field,
         generate_subscripts(header, 1) AS ordinal
  FROM ({LANDING_LINES})
) GROUP BY ALL"""
