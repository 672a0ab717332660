"""URL filtering with allow and block rules on host and path, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.errors import InvalidInputError
from hemline.llm.documents import lower_ascii, text_or_empty, unwrap_row, wrap_row
from hemline.llm.prefix_join import prefix_join
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Safe as a join key delimiter because it cannot appear in a host or a path.
_SEPARATOR = "#"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` (e.g. ``org/news``) and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be of any size. A rule matches its host and all
    subdomains when its path is a prefix of the page's path. The longest rule takes precedence, then the longer host,
    then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Hosts are reversed (``org.example.www.``) so that subdomain matching becomes prefix matching. One range join finds
    the rule hosts that match each page, and a second finds the rules for those hosts that also match its path.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path runs from there to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Every row is classified, including duplicates,
    and either input may be empty. Rules with no host or verdict are ignored, a null path matches all paths, and a
    verdict other than ``allow`` or ``block`` raises ``InvalidInputError``. The four added columns overwrite existing
    columns of the same name.
    """
    classified = _apply_rules(pages, rules, default, id_column, url_column)
    return unwrap_row(
        classified, {name: F.col(name) for name in ("host", "path", "rule", "verdict")}
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the pages that :func:`classify_urls` allows, unchanged."""
    return unwrap_row(
        _apply_rules(pages, rules, default, id_column, url_column).filter(
            F.col("verdict") == ALLOW
        )
    )


def _apply_rules(
    pages: DataFrame, rules: DataFrame, default: str, id_column: str, url_column: str
) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    rules = rules.select(
        "verdict",
        lower_ascii(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    rules = checkpoint(rules.filter("host != '' AND verdict IS NOT NULL"))
    max_host_length, max_path_length, invalid_verdict = rules.agg(
        F.max(F.length(_reverse_host(F.col("host")))),
        F.max(F.length("path")),
        F.max(F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))),
    ).first()
    if invalid_verdict is not None:
        raise InvalidInputError(
            f"a rule's verdict must be {ALLOW} or {BLOCK}, not {invalid_verdict!r}"
        )

    url = text_or_empty(url_column)
    host = lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    # Pages that are identical up to the longest rule's length share a verdict, so evaluate each truncated key once.
    site_key = F.struct(
        F.left(_reverse_host(F.col("host")), F.lit(max_host_length or 0)).alias("host"),
        F.left("path", F.lit(max_path_length or 0)).alias("path"),
    )
    parsed_pages = wrap_row(
        pages, id=F.col(id_column), host=host, path=path
    ).withColumn("site", site_key)
    site_rules = _resolve_site_rules(parsed_pages.select("site").distinct(), rules)
    classified = join_lookup(
        parsed_pages, site_rules, ["site"], F.struct("id", "host", "path")
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _resolve_site_rules(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each ``site`` that matches any rule."""
    host_key = _reverse_host(F.col("host"))
    rule_hosts = (
        rules.select(host_key.alias("key")).distinct().withColumn("rule", F.col("key"))
    )
    host_matches = prefix_join(
        sites.select(F.col("site.host").alias("key"), F.col("site").alias("probe")),
        rule_hosts,
    )

    rule_name = F.concat("host", "path")
    precedence = [F.length(rule_name).alias("length"), F.length("host").alias("depth")]
    rule_paths = (
        rules.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.concat(host_key, F.lit(_SEPARATOR), "path").alias("key"),
            F.struct(*precedence, "verdict", rule_name.alias("rule")).alias("rule"),
        )
    )
    site_paths = host_matches.select(
        F.concat("rule", F.lit(_SEPARATOR), "probe.path").alias("key"), "probe"
    )
    best_matches = (
        prefix_join(site_paths, rule_paths)
        .groupBy(F.col("probe").alias("site"))
        .agg(F.max("rule").alias("winner"))
    )
    return best_matches.select("site", "winner.rule", "winner.verdict")


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
