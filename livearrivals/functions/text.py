"""Text normalisation for display and for logs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Query parameters of the feed URL that carry credentials.
CREDENTIAL_PARAMS = ("app_id", "app_key")

# A credential parameter's value runs up to the next &, white space or quote.
CREDENTIAL_PATTERN = r"""(app_id|app_key)=[^&\s"']*"""


def normalize_towards(towards: Column) -> Column:
    """The exact lower-case text ``null`` becomes ``-``; anything else is kept.

    SQL NULL, empty text and other spellings of null pass through unchanged.
    """
    return F.when(towards == F.lit("null"), F.lit("-")).otherwise(towards)


def redact_credentials(text: Column) -> Column:
    """Replace the values of ``app_id=`` and ``app_key=`` with ``***``."""
    return F.regexp_replace(text, F.lit(CREDENTIAL_PATTERN), F.lit("$1=***"))
