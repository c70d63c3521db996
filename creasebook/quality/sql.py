"""DuckDB SQL reference implementations of the data quality checks, used by the tests."""

from creasebook.operators.sql import IS_DISMISSAL
from creasebook.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA
from creasebook.sources.sql import PARSED_DELIVERIES, PARSED_MATCHES

PROFILE_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ("{name}" IS NULL) AS null_count,
        count(*) FILTER ("{name}"::VARCHAR = 'NA') AS na_count
    FROM {table}"""
    for table, schema in (
        ("league_matches", MATCHES_SCHEMA),
        ("deliveries", DELIVERIES_SCHEMA),
    )
    for name in schema.names
)

CSV_BAD_RECORDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, file_name, record_no, reason, column_name
    FROM {records} WHERE reason IS NOT NULL"""
    for table, records in (
        ("match_csv", PARSED_MATCHES),
        ("delivery_csv", PARSED_DELIVERIES),
    )
)

MATCH_LINK_AUDIT_SQL = """
    WITH counts AS (
        SELECT match_id, count(*) FILTER (source = 'row') AS match_rows,
            count(*) FILTER (source = 'version') AS match_versions,
            count(*) FILTER (source = 'ball') AS delivery_rows
        FROM (
            SELECT match_id, 'row' AS source FROM league_matches
            UNION ALL SELECT match_id, 'version' FROM (SELECT DISTINCT * FROM league_matches)
            UNION ALL SELECT match_id, 'ball' FROM deliveries)
        GROUP BY ALL)
    SELECT match_id, CASE
            WHEN match_id IS NULL THEN 'null_id'
            WHEN match_rows = 0 THEN 'orphan_deliveries'
            WHEN match_versions > 1 THEN 'conflicting_match'
            WHEN match_rows > 1 THEN 'repeated_match'
            WHEN delivery_rows = 0 THEN 'no_deliveries' END AS issue,
        match_rows, match_versions, delivery_rows
    FROM counts WHERE issue IS NOT NULL"""

RESULT_RECONCILIATION_SQL = """
    SELECT match_id, result, win_by_runs, first_runs, second_runs, CASE
        WHEN first_runs IS NULL OR second_runs IS NULL THEN 'incomplete'
        WHEN result = 'runs' AND win_by_runs > 0 AND first_runs = second_runs + win_by_runs
            OR result = 'wickets' AND second_runs > first_runs
            OR result = 'tie' AND second_runs = first_runs THEN 'agrees'
        ELSE 'differs' END AS status
    FROM league_matches LEFT JOIN (
        SELECT match_id, (sum(total_runs) FILTER (inning = 1))::BIGINT AS first_runs,
            (sum(total_runs) FILTER (inning = 2))::BIGINT AS second_runs
        FROM deliveries GROUP BY ALL) USING (match_id)
    WHERE dl_applied = 0 AND result IN ('runs', 'wickets', 'tie')"""

DELIVERY_RULE_CHECKS_SQL = f"""
    SELECT *, concat_ws(',',
        if(match_id IS NULL OR coalesce(inning, 0) < 1 OR coalesce(ball, 0) < 1
            OR coalesce("over", -1) NOT BETWEEN 0 AND 19, 'position', NULL),
        if(coalesce(batsman, '') IN ('', 'NA') OR coalesce(bowler, '') IN ('', 'NA')
            OR batsman = non_striker, 'players', NULL),
        if(coalesce(batsman_runs, -1) < 0 OR coalesce(extra_runs, -1) < 0
            OR coalesce(total_runs, -1) <> batsman_runs::BIGINT + extra_runs, 'runs', NULL),
        if(is_wicket IS DISTINCT FROM {IS_DISMISSAL}::INTEGER, 'wicket', NULL)) AS failed_rules
    FROM deliveries WHERE failed_rules <> ''"""

DEDUPLICATE_DELIVERIES_SQL = """
    SELECT *, list_count([match_id, inning, "over", ball]) = 4
        AND count(*) OVER (PARTITION BY match_id, inning, "over", ball) > 1 AS is_conflict
    FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)"""

SPELLING_VARIANTS_SQL = """
    WITH mentions AS (
        SELECT unnest(['player', 'player', 'team', 'team']) AS entity,
            unnest([batsman, bowler, batting_team, bowling_team]) AS spelling
        FROM deliveries
        UNION ALL
        SELECT unnest(['venue', 'city']), unnest([match_venue, match_city]) FROM league_matches),
    spellings AS (
        SELECT entity, spelling, count(*) AS uses,
            trim(regexp_replace(lower(nfc_normalize(spelling)), '[[:space:]]+', ' ', 'g'), ' ')
                AS folded
        FROM mentions WHERE spelling IS NOT NULL GROUP BY entity, spelling)
    SELECT entity, spelling, uses,
        first(spelling) OVER (PARTITION BY entity, folded ORDER BY uses DESC, spelling) AS preferred
    FROM spellings QUALIFY count(*) OVER (PARTITION BY entity, folded) > 1"""
