"""All reference SQL (DuckDB) by query name, for tests that compare the jobs
with an independent engine over the same tables."""

from ledgerlens.operators.reference_sql import QUERIES as OPERATOR_QUERIES
from ledgerlens.plans.reference_sql import QUERIES as REPORT_QUERIES
from ledgerlens.sources.reference_sql import QUERIES as SOURCE_QUERIES


def reference_sql() -> dict[str, str]:
    return {**SOURCE_QUERIES, **OPERATOR_QUERIES, **REPORT_QUERIES}
