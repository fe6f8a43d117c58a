"""Model replies: strict JSON parsing and the read-only SQL guard."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_HALF_PAIR = re.compile("[\ud800-\udfff]")

REPLY_TYPE = StructType([
    StructField("action", StringType()), StructField("sql", StringType()), StructField("reply", StringType()),
])


def _reject_constant(token: str):
    raise ValueError(f"non-standard JSON constant {token}")


def _parse_one(text: str | None) -> tuple[str, str, str]:
    """(action, sql, reply) of one model output.

    Only a single standard JSON object counts (surrounding white space
    allowed); anything else, fenced or single-quoted JSON, arrays, numbers,
    prose or trailing text, is a chat reply carrying the raw text.
    """
    if text is None:
        return "chat", "", ""
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "chat", "", text
    if not isinstance(obj, dict):
        return "chat", "", text
    action = obj.get("action")
    sql = obj.get("sql")
    reply = obj.get("reply")
    return (
        _storable(action) if isinstance(action, str) else "chat",
        _storable(sql) if isinstance(sql, str) else "",
        _storable(reply) if isinstance(reply, str) else "",
    )


def _storable(text: str) -> str:
    """The text with half surrogate pairs, which JSON escapes can spell but
    no column can hold, replaced by U+FFFD."""
    return _HALF_PAIR.sub("\ufffd", text)


@F.pandas_udf(REPLY_TYPE)
def parse_reply_text(text: pd.Series) -> pd.DataFrame:
    """Arrow-batched strict parse of model output text (one small helper per row)."""
    parsed = [_parse_one(None if t is None or (isinstance(t, float) and pd.isna(t)) else t) for t in text]
    return pd.DataFrame(parsed, columns=["action", "sql", "reply"])


def parse_reply(output_text: Column, error_text: Column) -> Column:
    """Parsed reply struct; a failed call becomes chat carrying its error."""
    parsed = parse_reply_text(output_text)
    return F.when(
        error_text.isNotNull(),
        F.struct(F.lit("chat").alias("action"), F.lit("").alias("sql"), error_text.alias("reply")),
    ).otherwise(parsed)


def runs_sql(action: Column, sql: Column) -> Column:
    """A reply runs SQL exactly when it is a query with non-empty SQL."""
    return (action == "query") & (sql != "")


# --- read-only guard ----------------------------------------------------------

# String literals, quoted identifiers and comments, removed before words are examined.
# Possessive, so that a literal of any length needs no stack.
_LITERALS = r"""(?s)'(?:[^'\\]++|\\.|'')*+'|"(?:[^"\\]++|\\.|"")*+"|`(?:[^`]++|``)*+`|--[^\n]*+|/\*.*?\*/"""
# A query starts with SELECT, WITH or VALUES, possibly inside parentheses.
_QUERY_START = r"(?is)^\s*(\(\s*)*(SELECT|WITH|VALUES)\b"
# Calls into the JVM, and files named as tables.
_OUTSIDE = r"(?i)\b(reflect|try_reflect|java_method)`?\s*\(|\b(parquet|csv|json|orc|text|avro|binaryFile)`?\s*\.\s*`"


def statement_of(sql: Column) -> Column:
    """The SQL with surrounding white space removed, then one trailing
    semicolon, if any, removed."""
    trimmed = F.regexp_replace(sql, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r";$", "")


def looks_like_query(statement: Column) -> Column:
    """True when the statement begins as a query does and holds no semicolon
    outside literals and comments.  Every query passes; what else passes is
    for Spark's parser to refuse (``strata.plans.sqlrun.judged``)."""
    bare = F.regexp_replace(statement, _LITERALS, " ")
    return statement.isNotNull() & bare.rlike(_QUERY_START) & ~bare.contains(";")


def reaches_outside(statement: Column) -> Column:
    """True when a query calls Java methods or reads files by their path.
    String literals and comments don't count; quoted names do."""
    return F.regexp_replace(statement, f"(`(?:[^`]++|``)*+`)|{_LITERALS}", "$1 ").rlike(_OUTSIDE)


def wrap_query(statement: str) -> str:
    """Statement text as a subquery, with newlines so a trailing line comment
    cannot swallow the closing parenthesis."""
    return f"SELECT * FROM (\n{statement}\n)"
