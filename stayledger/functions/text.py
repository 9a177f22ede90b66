"""Text keys for matching people across records."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.arrow_udf(T.StringType())
def _to_nfc(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, form="NFC")


# Marked so that a filter on the result does not compute it a second time.
_to_nfc_once = _to_nfc.asNondeterministic()


def nfc(text: Column) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal.

    Spark has no built-in Unicode normalization; Arrow does it for whole batches.
    """
    return _to_nfc_once(text)


def name_key(name: Column) -> Column:
    """Name compared without case, surrounding blanks or repeated inner blanks."""
    return F.lower(F.regexp_replace(F.trim(nfc(name)), " +", " "))


def vat_key(vat: Column) -> Column:
    """Id number with dots, dashes and blanks removed; NULL when nothing is left."""
    digits = F.regexp_replace(vat, "[^0-9A-Za-z]", "")
    return F.when(digits != "", F.upper(digits))


def email_key(email: Column) -> Column:
    e = F.lower(F.trim(nfc(email)))
    return F.when(e != "", e)


def text_key(text: Column) -> Column:
    """Text compared without case or surrounding white space; NULL when nothing is left."""
    key = F.lower(F.regexp_replace(nfc(text), r"(?U)^\s+|\s+$", ""))
    return F.nullif(key, F.lit(""))


def id_key(text: Column) -> Column:
    """Letters and digits of an id number, whatever their case; NULL when nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(nfc(text), r"[^\p{L}\p{Nd}]", "")), F.lit(""))
