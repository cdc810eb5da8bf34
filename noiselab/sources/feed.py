"""Decoding stored feed responses.

A response body is a JSON envelope ``{"metadata": ..., "rows": [[...], ...]}``
whose rows are positional; ``metadata`` names the positions either as
``{"headers": [names]}`` or as ``[{"headers": name}, ...]``. Decoding is done
with ``from_json`` and array functions on the executors: the header positions
of the 24 feed fields are found once per response, then every row is exploded
and its values picked by position and typed. Values arrive as JSON text
(numbers may be quoted); numeric text is converted, anything else in a numeric
field becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noiselab.schemas import FEED_FIELDS

# Rows are read as JSON text first, so that a malformed one does not spoil the others.
ENVELOPE_SCHEMA = "metadata string, rows array<string>"
HEADERS_AS_OBJECT = "struct<headers: array<string>>"
HEADERS_AS_LIST = "array<struct<headers: string>>"

RESPONSE_COLUMNS = ("response_id", "area", "window_start", "window_end", "fetched_at", "http_status")


# Numeric text as the feed sends it, blanks allowed around it.
_NUMBER_SQL = r"'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"
_INTEGER_SQL = r"'^\\s*[+-]?[0-9]+\\s*$'"


def _typed_sql(raw: str, dtype: T.DataType) -> str:
    """SQL typing one raw JSON value: numbers from numeric text, null for other text."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        name = "BIGINT" if isinstance(dtype, T.LongType) else "INT"
        as_double = f"try_cast({raw} AS DOUBLE)"
        return (f"CASE WHEN {raw} RLIKE {_INTEGER_SQL} THEN try_cast({raw} AS {name}) "
                f"WHEN {raw} RLIKE {_NUMBER_SQL} AND {as_double} = floor({as_double}) "
                f"THEN try_cast({as_double} AS {name}) END")
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN {raw} RLIKE {_NUMBER_SQL} THEN try_cast({raw} AS DOUBLE) END"
    return raw


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Responses with ``headers`` (array of names or null) and ``rows`` parsed from the body.

    ``envelope_ok`` is true when the status is 200 and the body is a JSON
    object holding both ``metadata`` (in either shape) and ``rows``.
    """
    # As a generator's result, the parsed body is not computed again for every filter and column that uses it.
    env = F.from_json(F.col("body"), ENVELOPE_SCHEMA)
    parsed = responses.select(*RESPONSE_COLUMNS, F.inline(F.array(env)))
    meta = F.col("metadata")
    as_object = F.from_json(meta, HEADERS_AS_OBJECT)["headers"]
    as_list = F.transform(F.from_json(meta, HEADERS_AS_LIST), lambda h: h["headers"])
    headers = F.coalesce(as_object, as_list)
    return parsed.select(
        *RESPONSE_COLUMNS, headers.alias("headers"), "rows",
    ).withColumn(
        "envelope_ok",
        (F.col("http_status") == 200) & F.col("headers").isNotNull() & F.col("rows").isNotNull(),
    )


def exploded_rows(envelopes: DataFrame) -> DataFrame:
    """One row per element of ``rows`` of every parsable envelope, decoded into the 24 typed fields.

    Adds ``row_index`` (0-based), ``arity_ok`` (value count equals header
    count) and ``in_window`` (decoded time inside ``[window_start, window_end)``).
    A field missing from the headers is null.
    """
    ok = envelopes.where(F.col("envelope_ok"))
    positions = [f"array_position(headers, '{name}') AS `_p_{name}`" for name, _ in FEED_FIELDS]
    located = ok.selectExpr(*RESPONSE_COLUMNS, "size(headers) AS _n_headers", "rows", *positions)
    rows = located.selectExpr(
        *RESPONSE_COLUMNS, "_n_headers", *[f"`_p_{name}`" for name, _ in FEED_FIELDS],
        "posexplode(transform(rows, r -> from_json(r, 'array<string>'))) AS (row_index, _values)")
    raw = [f"CASE WHEN `_p_{name}` > 0 THEN try_element_at(_values, CAST(`_p_{name}` AS INT)) END AS `_r_{name}`"
           for name, _ in FEED_FIELDS]
    picked = rows.selectExpr(*RESPONSE_COLUMNS, "CAST(row_index AS INT) AS row_index",
                             "coalesce(size(_values) = _n_headers, false) AS arity_ok", *raw)
    decoded = picked.selectExpr(
        *RESPONSE_COLUMNS, "row_index", "arity_ok",
        *[f"CAST({_typed_sql(f'`_r_{name}`', dtype)} AS {dtype.simpleString()}) AS `{name}`"
          for name, dtype in FEED_FIELDS])
    in_window = (F.col("time").isNotNull() & (F.col("time") >= F.col("window_start"))
                 & (F.col("time") < F.col("window_end")))
    return decoded.withColumn("in_window", F.col("arity_ok") & in_window)


def decode_envelopes(df: DataFrame, json_col: str = "body") -> DataFrame:
    """Decode envelopes held in ``json_col`` of any table with the response columns into event rows."""
    source = df if json_col == "body" else df.withColumnRenamed(json_col, "body")
    return decode_feed_responses(source)


def decode_feed_responses(responses: DataFrame) -> DataFrame:
    """Typed event rows of every parsable envelope whose value count matches its headers.

    Rows outside the requested window, repeated rows and re-fetched windows are all kept.
    """
    rows = exploded_rows(parse_envelopes(responses)).where(F.col("arity_ok"))
    return rows.select("response_id", "row_index", *[name for name, _ in FEED_FIELDS])


def quarantine_feed_responses(responses: DataFrame) -> DataFrame:
    """Every response or envelope row the event store rejects, with the reason.

    Whole responses: ``http_error`` (status other than 200) or ``bad_body``
    (null, truncated or not an envelope); their ``row_index`` is null. Rows:
    ``bad_arity`` (not an array, or value count differs from header count), otherwise
    ``outside_window`` (time null or outside the requested window).
    """
    env = parse_envelopes(responses)
    whole = env.where(~F.col("envelope_ok")).select(
        "response_id", F.lit(None).cast("int").alias("row_index"),
        F.when(F.col("http_status") != 200, F.lit("http_error")).otherwise(F.lit("bad_body")).alias("reason"),
        "http_status")
    rows = exploded_rows(env).where(~F.col("in_window")).select(
        "response_id", "row_index",
        F.when(~F.col("arity_ok"), F.lit("bad_arity")).otherwise(F.lit("outside_window")).alias("reason"),
        "http_status")
    return whole.unionByName(rows)
