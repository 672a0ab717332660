"""Build and normalize the join keys shared by all tables: product code and context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.text import regexp_extract_or_null, has_visible_ascii_ends, trim

CODE_LENGTH = 10
PAIR_KEYS = ["context", "product_code"]


def standard_code(code: Column | str) -> Column:
    """Trim and zero-pad a product code. Longer codes are not truncated; blank codes become null."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(has_visible_ascii_ends(code), _zero_pad_code(code)).otherwise(
        _zero_pad_code(trim(code))
    )


def _zero_pad_code(code: Column) -> Column:
    return F.when(F.length(code) >= CODE_LENGTH, code).when(
        code != "", F.lpad(code, CODE_LENGTH, "0")
    )


def context_key(body_group: Column, occasion: Column) -> Column:
    """Build a context key such as ``C3_work`` from a body group and occasion. Return null if either is null."""
    return F.concat(F.lit("C"), body_group.cast("string"), F.lit("_"), occasion)


def context_from_tag(tag: Column | str) -> Column:
    """Convert a legacy tag (``cluster_3_work``, ``cluster_3_rent_work``) to a context key; null for other formats."""
    normalized_tag = F.replace(tag, F.lit("_rent_"), F.lit("_"))
    return F.concat(
        F.lit("C"),
        regexp_extract_or_null(normalized_tag, r"(?s)\Acluster_([0-9]+_.+)\z"),
    )
