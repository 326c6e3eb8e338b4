"""Parse and validate the JSON bodies of scoring requests, entirely in the JVM.

A body is well-formed if it is one strict JSON object, though unquoted ``NaN``, ``Infinity`` and
``-Infinity`` are tolerated. Only top-level keys are read. Keys are case-sensitive, duplicate keys
take the last value and unknown keys are ignored. A request is valid if ``Time``, ``Amount`` and
``V1`` to ``V28`` are all finite numbers, quoted or unquoted, and the amount is not negative.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.columns import evaluate_once, let
from paysift.functions.numeric import parse_decimal
from paysift.operators.features import with_hour
from paysift.schema import COMPONENTS, external_name
from paysift.sources.lines import read_lines

REQUEST_COLUMNS = ("time_s", "amount", *COMPONENTS)
FIELDS = tuple(map(external_name, REQUEST_COLUMNS))

MALFORMED = "body:malformed"

# Infinity literals that Spark's JSON parser accepts but that are not allowed in a request.
_NONSTANDARD_INFINITY_PATTERN = r"INF|\+Infinity"

# The parser's depth and length limits are configurable, except for key length. This pattern
# matches every string; its two groups capture values in full but truncate keys.
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_JSON_STRING_PATTERN = rf'"({_JSON_CHAR_PATTERN}{{0,64}}+)(?:{_JSON_CHAR_PATTERN}*+(?="\s*+:)|({_JSON_CHAR_PATTERN}*+))"'
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

# The parser cannot return a value nested this deeply as a string, regardless of its options.
_NESTING_DEPTH_LIMIT = 1_000
# Matches a bracket or the text between two brackets, ignoring brackets inside strings.
_NESTING_TOKEN_PATTERN = rf'[\[\]{{}}]|(?:"{_JSON_CHAR_PATTERN}*+"|[^"\[\]{{}}])++'

_FIELD_NAMES = ", ".join(f"'{field}'" for field in FIELDS)
_IS_FINITE = "abs(x) < double('inf')"
_ERRORS_SQL = f"""
    array_compact(zip_with(numbers, array({_FIELD_NAMES}), (x, field) -> CASE
        WHEN x IS NULL THEN field || ':missing'
        WHEN NOT {_IS_FINITE} THEN field || ':not_number'
        WHEN x < 0 AND field = 'Amount' THEN field || ':negative'
    END))
"""
# A single-row generator ensures this is evaluated once. Valid requests skip error collection.
_VALIDATION_SQL = f"""
    inline(array(if(
        forall(numbers, x -> {_IS_FINITE}) AND numbers[{FIELDS.index("Amount")}] >= 0,
        struct(true AS well_formed, numbers AS finite_numbers, array() AS errors),
        struct(
            numbers IS NOT NULL AS well_formed,
            transform(numbers, x -> if({_IS_FINITE}, x, NULL)) AS finite_numbers,
            coalesce({_ERRORS_SQL}, array('{MALFORMED}')) AS errors
        )
    )))
"""


def read_request_files(spark: SparkSession, paths: str) -> DataFrame:
    """Read JSON Lines files as a requests table, skipping blank lines.

    ``request_id`` is the line's index across all files, and ``received_at`` is the file's
    modification time.
    """
    lines = read_lines(spark, paths).filter("trim(line_text) <> ''")
    return lines.selectExpr(
        "line_id AS request_id",
        "bigint(NULL) AS merchant_id",
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "CAST(modified_at AS timestamp_ntz) AS received_at",
        "line_text AS body",
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``well_formed``, ``errors``, ``is_valid``, the 30 typed inputs and ``hour``.

    ``errors`` lists ``field:reason`` in field order. Unparseable inputs are null. Also works on
    streams. Duplicates are kept so that callers can deduplicate after selecting fewer columns.
    """
    parsed = (
        requests.withColumn("numbers", evaluate_once(_numbers(F.col("body"))))
        .selectExpr(*requests.columns, _VALIDATION_SQL)
        .selectExpr(
            *requests.columns,
            "well_formed",
            "errors",
            "size(errors) = 0 AS is_valid",
            *[
                f"finite_numbers[{i}] AS {name}"
                for i, name in enumerate(REQUEST_COLUMNS)
            ],
        )
    )
    return with_hour(parsed)


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_requests`, including duplicates."""
    return parse_requests(requests).filter("is_valid")


def format_rejection_reasons() -> Column:
    """Format a parsed request's errors as a comma-separated string."""
    return F.array_join("errors", ",").alias("reasons")


def _numbers(body: Column) -> Column:
    """Parse the 30 fields into an array: null where missing, non-finite where non-numeric.

    The array itself is null for a malformed body. Nearly all bodies contain unquoted numbers and
    need only one typed parse; the rest fall back to parsing the fields as strings.
    """
    doubles = _read_fields(body, "double", bare_non_numbers=False)
    sanitized = F.regexp_replace(
        F.regexp_replace(body, _JSON_STRING_PATTERN, '"$1$2"'),
        _NONSTANDARD_INFINITY_PATTERN,
        "?",
    )
    pruned = let(sanitized, _prune_deeply_nested_values)
    strings = let(
        pruned, lambda text: _read_fields(text, "string", bare_non_numbers=True)
    )
    return F.coalesce(doubles, F.transform(strings, parse_decimal))


def _prune_deeply_nested_values(body: Column) -> Column:
    """Empty the nested arrays and objects of a well-formed body that may hit the depth limit.

    This does not affect validation: an array or object is non-numeric regardless of its contents.
    """

    def make_state(depth: Column, text: Column) -> Column:
        return F.struct(depth.alias("depth"), text.alias("text"))

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        top_level_token = F.when(F.least(depth, acc["depth"]) <= 1, token)
        return make_state(depth, F.concat_ws("", acc["text"], top_level_token))

    tokens = F.regexp_extract_all(body, F.lit(_NESTING_TOKEN_PATTERN), 0)
    pruned = F.aggregate(tokens, make_state(F.lit(0), F.lit("")), consume_token)["text"]
    may_hit_depth_limit = F.regexp_count(body, F.lit(r"[\[{]")) >= _NESTING_DEPTH_LIMIT
    well_formed = _read_object(body, [], bare_non_numbers=True).isNotNull()
    return F.when(may_hit_depth_limit & well_formed, pruned).otherwise(body)


def _read_fields(body: Column, field_type: str, bare_non_numbers: bool) -> Column:
    """Parse the 30 fields into an array of ``field_type``, or return null if parsing fails."""

    def to_array(record: Column) -> Column:
        return F.when(record.isNotNull(), F.array(*[record[field] for field in FIELDS]))

    field_ddls = [f"{field} {field_type}" for field in FIELDS]
    return let(_read_object(body, field_ddls, bare_non_numbers), to_array)


def _read_object(body: Column, field_ddls: list[str], bare_non_numbers: bool) -> Column:
    """Parse the body into a struct, or return null unless it is exactly one matching JSON object.

    ``from_json`` ignores anything after the first complete value. To detect trailing content, the
    body is wrapped in a two-element array whose second element is a sentinel with the body's hash.
    """
    checksum = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), body, F.lit(',{"seal":"'), checksum, F.lit('"}]}')
    )
    item_ddl = ", ".join([*field_ddls, "seal string"])
    document = F.from_json(
        wrapped,
        f"items array<struct<{item_ddl}>>, corrupt string",
        {
            "columnNameOfCorruptRecord": "corrupt",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(bare_non_numbers).lower(),
            **_UNLIMITED_JSON_OPTIONS,
        },
    )

    def unwrap_body(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["corrupt"].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)["seal"] == checksum)
        )
        return F.when(is_valid, F.get(items, 0))

    return let(document, unwrap_body)
