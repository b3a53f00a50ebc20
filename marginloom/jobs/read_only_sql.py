"""Run read-only ad hoc SQL against the registered views."""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

# Also match quoted text and comments so that their contents are not rewritten.
_TOKEN_PATTERN = re.compile(
    r"""(?<![\w.]) (`?) (?P<layer>raw|model|analytics) \1 \. (`?) (?P<name>\w+) \3
      | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` | --[^\n]* | /\*.*?\*/
      | (?P<superfluous> (?<=\bshow) \s+ all (?=\s+tables\b) | ; (?= \s* (?:--[^\n]*\s*)*+ \Z ) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)

# Catalyst node names for metadata statements, and for expressions and operators that run external code.
_METADATA_STATEMENTS = {
    "ShowTables",
    "ShowViews",
    "ShowColumns",
    "DescribeRelation",
    "DescribeColumn",
}
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(CallMethodViaReflection|TryReflect|ScriptTransformation)"'
)


def run_query(spark: SparkSession, statement: str) -> DataFrame:
    """Run a single query or supported `SHOW` / `DESCRIBE` statement, and reject anything else.

    Views can also be referenced as `raw.fact_orders` or `analytics.customer_value`. Queries that call Java
    methods or scripts are rejected. This is not access control: a query can read anything the session can.
    """

    def rewrite_token(token: re.Match) -> str:
        view_name = f"{token['layer']}_{token['name']}"
        if token["layer"] and spark.catalog.tableExists(view_name):
            return view_name
        return "" if token["superfluous"] else token[0]

    statement = _TOKEN_PATTERN.sub(rewrite_token, statement)
    try:
        parsed_plan = (
            spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        )
        if parsed_plan.nodeName() in _METADATA_STATEMENTS:
            return spark.sql(statement)
        # Spark's grammar only allows a query inside parentheses, so other statements fail to parse.
        result_df = spark.sql(f"(\n{statement}\n)")
    except ParseException as error:
        raise ValueError(
            f"not a single read-only statement: {error.getMessage()}"
        ) from error
    if _EXTERNAL_CODE_PATTERN.search(
        result_df._jdf.queryExecution().analyzed().toJSON()
    ):
        raise ValueError(
            "not a read-only statement: it calls a Java method or a script"
        )
    return result_df
