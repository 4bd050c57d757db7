"""Parse raw CSV lines of flight deliveries into the typed flight table.

Input is a table of text lines ``(file_name, line_no, line)``; line 1 of each
file is its header.  Parsing runs entirely in JVM built-ins (regular
expressions and ``try_cast``), one pass over the lines, with no Python in the
data path:

* one trailing carriage return is dropped from every line;
* a file is accepted only when its line 1 is exactly the 29 column names in
  table order; every line of any other file is quarantined;
* later non-empty lines are split as CSV (comma separator, double-quote
  quoting, a doubled quote inside quotes is a literal quote);
* a line is valid with exactly 29 fields whose integer fields are ``NA``,
  empty, or an optional minus and digits within 32-bit range, no spaces;
* unquoted ``NA`` or empty becomes NULL, a quoted ``""`` stays an empty
  string, other quoted text is kept without its quotes.

The header check is a join against one row per accepted file, which the
adaptive planner broadcasts once the (small) set of headers is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_FIELDS

# The header every delivered file must start with.
FLIGHT_HEADER = ",".join(FLIGHT_COLUMNS)

# One CSV field per match, with its leading separator: a quoted field
# (doubled quotes allowed inside) or an unquoted run without commas or quotes.
_FIELD_PATTERN = r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)'

# Reasons a line is quarantined.
REASON_FILE_HEADER = "file_header_mismatch"
REASON_REPEATED_HEADER = "repeated_header"
REASON_QUOTING = "malformed_quoting"
REASON_FIELD_COUNT = "wrong_field_count"
REASON_INTEGER = "bad_integer"


def _int_value(token: Column) -> Column:
    """An integer field's value; NA, empty and out-of-range text give NULL."""
    return F.translate(token, '"', "").try_cast("int")


# The flight schema as DDL, for the CSV parser.
FLIGHT_DDL = ", ".join(f"{name} {kind}" for name, kind in FLIGHT_FIELDS)

# Positions of the integer columns among the 29 fields.
_INT_POSITIONS = [i for i, (_, kind) in enumerate(FLIGHT_FIELDS) if kind == "int"]

# A well-formed data line: exactly 29 fields, strings quoted or bare, integer
# fields NA, empty or optionally signed digits (bare or inside quotes).
_STRING_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
_INT_FIELD = r'(?:NA|-?[0-9]++|"(?:NA|-?[0-9]++)?")?'
LINE_PATTERN = "^" + ",".join(_INT_FIELD if kind == "int" else _STRING_FIELD for _, kind in FLIGHT_FIELDS) + r"\z"

# A field of ten or more digits may not fit in 32 bits and is checked one by one.
_LONG_NUMBER = r'(?:^|,)"?-?[0-9]{10,}"?(?:,|\z)'


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Classify every raw line; one row per non-empty line.

    The result has the 29 typed flight columns, ``file_name``, ``line_no``,
    the line ``text`` (carriage return removed), ``valid`` and ``reason``
    (NULL for valid lines).  Header lines (line 1) of accepted files are not
    returned; header lines of rejected files are quarantined like the rest.

    One anchored regular expression checks a line's shape (field count,
    quoting, integer syntax) in a single pass; a second extracts the fields.
    The per-field 32-bit range check and the diagnosis of a bad line's
    reason only run for the few lines that need them, so valid lines cost
    two regular-expression passes and plain column expressions, all inside
    generated code.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    base = lines.select("file_name", "line_no", text.alias("text"))

    accepted = (
        base.where((F.col("line_no") == 1) & (F.col("text") == F.lit(FLIGHT_HEADER)))
        .select("file_name")
        .distinct()
        .withColumn("file_ok", F.lit(True))
    )

    split = (
        base.where(F.col("text") != "")
        .join(accepted, "file_name", "left")
        .where(~((F.col("line_no") == 1) & F.col("file_ok").isNotNull()))
        .withColumn("shape_ok", F.col("text").rlike(LINE_PATTERN))
    )
    # Fields are split here only where needed (diagnosing a bad line, the
    # range check of long numbers, a quoted NA); each use sits in a branch
    # that ordinary lines never take.  get() yields NULL past the end.
    fields = F.regexp_extract_all(F.col("text"), F.lit(_FIELD_PATTERN), 1)
    token = [F.get(fields, i) for i in range(len(FLIGHT_FIELDS))]
    in_range = F.forall(
        F.array(*[token[i] for i in _INT_POSITIONS]),
        lambda t: F.translate(t, '"', "").isin("NA", "") | _int_value(t).isNotNull(),
    )
    reason = (
        F.when(F.col("file_ok").isNull(), F.lit(REASON_FILE_HEADER))
        .when(F.col("text") == F.lit(FLIGHT_HEADER), F.lit(REASON_REPEATED_HEADER))
        .when(F.col("shape_ok") & ~F.col("text").rlike(_LONG_NUMBER), F.lit(None))
        .when(F.col("shape_ok") & in_range, F.lit(None))
        .when(F.col("shape_ok"), F.lit(REASON_INTEGER))
        .when(F.array_join(fields, ",") != F.col("text"), F.lit(REASON_QUOTING))
        .when(F.size(fields) != len(FLIGHT_FIELDS), F.lit(REASON_FIELD_COUNT))
        .otherwise(F.lit(REASON_INTEGER))
    )
    # Lines that passed the shape check split the same way under Spark's CSV
    # parser, which types them natively: unquoted NA or empty is NULL, a
    # quoted "" is an empty string.  Only a quoted "NA" differs (the parser
    # cannot tell it from a bare NA), so string fields holding one are fixed.
    csv = F.from_csv(F.col("text"), FLIGHT_DDL, {"nullValue": "NA", "escape": '"', "mode": "PERMISSIVE"})
    quoted_na = F.col("text").contains('"NA"')
    typed = [
        (
            csv[name]
            if kind == "int"
            else F.when(quoted_na & (token[i] == '"NA"'), F.lit("NA")).otherwise(csv[name])
        ).alias(name)
        for i, (name, kind) in enumerate(FLIGHT_FIELDS)
    ]
    return split.select(*typed, "file_name", "line_no", "text", reason.alias("reason")).withColumn(
        "valid", F.col("reason").isNull()
    )


def valid_flights(parsed: DataFrame) -> DataFrame:
    """The typed flight rows, with ``file_name`` and ``line_no``, of valid lines."""
    return parsed.where(F.col("valid").cast("boolean")).select(*FLIGHT_COLUMNS, "file_name", "line_no")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their file, line number, text and reason."""
    return parsed.where(~F.col("valid").cast("boolean")).select("file_name", "line_no", "text", "reason")
