"""Column expressions for parsing `key=value` tags in FASTA headers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract, regexp_substr


def extract_tag(header: Column | str, key: str) -> Column:
    """Extract the value of the first `key=` tag, or an empty string if the tag is missing."""
    return regexp_extract(header, rf"(?:\A|[ \t]){key}=([^ \t]*)", 1)


def extract_depth_text(header: Column | str) -> Column:
    """Extract the depth tag as a string, or null if it is not a plain decimal number."""
    return regexp_substr(extract_tag(header, "depth"), lit(r"\A[0-9]+(\.[0-9]+)?\z"))


def is_circular(header: Column | str) -> Column:
    """Check that the circular tag is `true` (case-insensitive). Never returns null."""
    return extract_tag(header, "circular").rlike(r"\A(?i)true\z").eqNullSafe(True)


def decimal_sort_key(number: str, power_of_ten: int = 0) -> Column:
    """Build an arbitrary-precision numeric sort key for the decimal string `number` times 10^`power_of_ten`."""
    digits = f"replace({number}, '.')"
    leading_zeros = f"length({digits}) - length(trim(LEADING '0' FROM {digits}))"
    significant_digits = f"trim(BOTH '0' FROM {digits})"
    exponent = f"length(substring_index({number}, '.', 1)) - ({leading_zeros}) + {power_of_ten}"
    # Zero gets a null exponent, so it sorts first.
    sort_key = f"struct(if({significant_digits} = '', NULL, {exponent}) AS exponent, {significant_digits} AS digits)"
    return expr(f"if({number} IS NULL, NULL, {sort_key})")
