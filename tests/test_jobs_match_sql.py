"""Every named job with a SQL statement of its result matches DuckDB's answer.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their own names.  Rows compare as multisets; doubles to nine
significant digits.
"""

import duckdb
import pytest

from tradeflows.plans import jobs
from tradeflows.plans.jobs_sql import ORACLE_SQL, STATUS_CTE
from conftest import rows_of

TABLES = ("flow_records", "flow_files", "countries", "products", "run_requests")
# Jobs that write outputs are checked with their read-back rows as well.
FOLDERS = ("sf0.001", "odd")
# Jobs that only read raw rows, lookups, the listing or the option table;
# every other job reads clean flows and fails when no flow file is accepted.
RAW_JOBS = {
    "catalog_files", "scan_flows", "normalize_missing", "quarantine_bad_rows", "file_quality_report",
    "load_countries", "load_products", "read_table", "role_columns", "duplicate_lookup_keys",
    "profile_table", "shared_key_columns", "validate_run_options",
}


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    con = _duck(path)
    accepted = con.execute("WITH " + STATUS_CTE.strip() + " SELECT count(*) FROM status WHERE reason IS NULL").fetchall()[0][0]
    if accepted == 0 and name not in RAW_JOBS:
        with pytest.raises(ValueError, match="no flow file was accepted"):
            getattr(jobs, name)(spark, path)
        return
    df = getattr(jobs, name)(spark, path)
    got = df.collect()
    expected = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in expected.description]
    want = expected.fetchall()
    assert df.columns == cols
    assert rows_of(got) == rows_of(want)
