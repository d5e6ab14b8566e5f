"""Filter URLs with allow and block rules, and propagate blocks to URL aliases.

A blocked page is often reachable at other URLs: mirrors that declare it as canonical, and pages
that redirect to it. These links group URLs into connected components. A block applies to the whole
component, except for URLs that a rule explicitly allows.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from churnsift.llm.expressions import ascii_lower, let, sequence_from_one
from churnsift.llm.tasks import Batches, Columns, map_batches, workspace
from churnsift.operators.components import connected_components
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize
from churnsift.sources.tables import create_literal_df

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments, scripts and styles are matched but not captured, so tags inside them are skipped.
_ALIAS_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)"
    r"|((?:base\s|link\s(?=[^<>]*?canonical)|meta\s(?=[^<>]*?refresh))[^<>]*+)>)"
)
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.I
)


def build_rules_table(
    spark: SparkSession, allowlist: Iterable[str], blocklist: Iterable[str]
) -> DataFrame:
    """Parse rules like ``example.org/forum/`` into ``host``, ``path`` and ``action`` columns."""
    rows = [
        (host, slash + path, action)
        for action, rules in ((ALLOW, allowlist), (BLOCK, blocklist))
        for host, slash, path in (rule.partition("/") for rule in rules)
    ]
    return create_literal_df(spark, rows, "host string, path string, action string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked, with the reason.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence,
    and ties go to allow rules. ``redirects`` optionally adds HTTP redirects (``source`` and
    ``target`` URLs) to the links extracted from the HTML. Targets need not appear in ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``, which is
    set when a blocked alias determined the verdict. Pages with no rule or blocked alias are allowed.
    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Null or
    empty HTML has no links, duplicate rows are preserved, and rules containing a null are ignored.
    """
    url = col("url")
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    with workspace(pages.sparkSession) as keep:
        edges = materialize(
            links.select(
                *(
                    normalize_url(col(col_name)).alias(col_name)
                    for col_name in links.columns
                )
            )
            .filter(col("source") != col("target"))
            .distinct()
        )
        endpoints = edges.select(explode(array("source", "target")).alias("address"))
        rule_matches = materialize(
            _match_best_rules(endpoints.union(pages.select(normalize_url(url))), rules)
        )
        verdicts = keep(
            rule_matches.unionByName(
                _find_blocked_aliases(edges, rule_matches), allowMissingColumns=True
            )
        )
    parsed_urls = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        path(url).alias("path"),
        normalize_url(url).alias("address"),
    )
    verdict = coalesce("verdict", lit(ALLOW)).alias("verdict")
    return lookup_join(parsed_urls, verdicts, ["address"], "left").select(
        "page_id", "host", "path", "rule", verdict, "blocked_alias"
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects as ``source`` and ``target`` URLs.

    Tags are prefiltered in Spark, so only the few candidates are sent to Python.
    """
    tags = array_remove(regexp_extract_all("html", lit(_ALIAS_TAG_PATTERN), 1), "")
    pages_with_tags = pages.filter(col("url").contains("://")).select(
        "url",
        explode(F.filter(array(tags), lambda matches: size(matches) > 0)).alias("tags"),
    )
    return map_batches(pages_with_tags, _resolve_links, "source string, target string")


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Build a page key by dropping the URL's scheme name and fragment and lowercasing its host."""
    return when(
        url.contains("://"),
        concat(lit("://"), extract_host(url), path(url), _extract_url_part(url, 3)),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matching ``address``.

    Uses an equi-join on domain so that it scales to any number of rules.
    """
    rules = rules.select(
        ascii_lower(col("host")).alias("domain"), col("path").alias("prefix"), "action"
    ).filter(col("action").isin(ALLOW, BLOCK))
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 0
    domain_suffixes = let(
        extract_host(col("address")),
        lambda host: transform(
            sequence_from_one(lit(max_depth)),
            lambda n: call_function("substring_index", host, lit("."), -n),
        ),
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        urls.withColumn("domain", explode(array_distinct(domain_suffixes)))
        .join(rules, "domain")
        .filter(path(col("address")).startswith(col("prefix")))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.rule", col("best.action").alias("verdict"))
    )


def _find_blocked_aliases(edges: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Return URLs that match no rule but share a connected component with a blocked URL.

    ``blocked_alias`` is the lexicographically smallest blocked URL in the component.
    """
    components = connected_components(edges, "source", "target").select("node", "root")
    members = components.union(components.select("root", "root").distinct()).toDF(
        "address", "root"
    )
    blocked_components = materialize(
        members.join(rule_matches.filter(col("verdict") == BLOCK), "address")
        .groupBy("root")
        .agg(substr(F.min("address"), lit(len("://") + 1)).alias("blocked_alias"))
    )
    return lookup_join(
        members.join(rule_matches, "address", "anti"), blocked_components, ["root"]
    ).select("address", lit(BLOCK).alias("verdict"), "blocked_alias")


class _AliasTagParser(HTMLParser):
    """Extracts the first base URL, canonical link and refresh target, as browsers and crawlers do."""

    def __init__(self, tags: list[str]):
        super().__init__()
        self.found: dict[str, str] = {}
        for tag in tags:
            self.feed(f"<{tag}>")
            self.reset()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        target = ""
        if (
            tag == "base"
            or tag == "link"
            and "canonical" in attributes.get("rel", "").lower().split()
        ):
            target = attributes.get("href", "")
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            match = _REFRESH_TARGET.match(attributes.get("content", ""))
            target = match[1] if match else ""
        if target.strip():
            self.found.setdefault(tag, target.strip())


def _resolve_links(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        sources, targets = [], []
        for page in batch.to_pylist():
            urls_by_tag = _AliasTagParser(page["tags"]).found
            base_url = urls_by_tag.pop("base", "")
            for target in urls_by_tag.values():
                # Skip malformed URLs.
                with suppress(ValueError):
                    targets.append(urljoin(urljoin(page["url"], base_url), target))
                    sources.append(page["url"])
        yield sources, targets
