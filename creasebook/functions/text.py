"""Name normalisation for comparisons that ignore case, whitespace and Unicode composition."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalise_nfc_lower(name: Column) -> Column:
    """Apply Unicode NFC normalisation, then convert to lowercase.

    Spark has no built-in normalisation function but bundles ICU, which keeps the work in the JVM.
    The call uses reflection, so apply it to distinct names rather than to every ball-level row.
    """
    nfc_name = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    return F.when(name.isNotNull(), F.lower(nfc_name))


def normalise_name(name: Column) -> Column:
    """Normalise a name to lowercase NFC, then collapse and trim whitespace."""
    return F.trim(F.regexp_replace(_normalise_nfc_lower(name), r"\s+", " "))


def normalise_name_without_spaces(name: Column) -> Column:
    """Normalise a name to lowercase NFC and remove all ASCII whitespace."""
    return F.regexp_replace(_normalise_nfc_lower(name), r"\s+", "")
