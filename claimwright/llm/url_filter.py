"""URL filtering by explicit rules and by empirical-Bayes host reputation, in built-in functions.

A host's share of bad pages has a beta prior whose mean comes from the other hosts of its registered
domain. The domain's prior comes from the other domains of its suffix, and the suffix's from all
pages. How many pages a prior is worth is estimated per level, by the method of moments for the
beta-binomial model. A host is blocked only if even a lower bound of its posterior is too high, so
a few bad pages don't condemn a host, while a new host of a bad domain starts out blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.rules import first_match
from claimwright.operators.execution import materialize, temporary_stages
from claimwright.operators.joins import enrich
from claimwright.operators.shaping import alias_columns

URL_PATTERN = r"://([^/?#]*)([^?#]*)"
HOST_LEVELS = ("suffix", "domain", "host")
# A prior is worth between so many pages. The least applies where the data can't tell.
MIN_PRIOR_PAGES, MAX_PRIOR_PAGES = 2.0, 200.0
# Common public suffixes of two labels. Every other suffix is taken to be a host's last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)


class UrlRule(NamedTuple):
    """Fits `host` and all of its subdomains, if a URL's path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationConfig:
    """Block a host whose bad share, less `deviations` standard deviations, is over the maximum."""

    max_bad_share: float = 0.5
    deviations: float = 1.645
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def url_host(url: Column | str = "url") -> Column:
    """What follows the first '://' up to '/', '?' or '#', with A-Z in lower case; or empty."""
    host = F.coalesce(F.regexp_extract(url, URL_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str = "url") -> Column:
    """What follows the host up to '?' or '#'; or empty."""
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))


def _add_domain_and_suffix(
    hosts: DataFrame, two_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add `domain` and `suffix`, ignoring user and port. An IP address is a domain by itself."""
    name = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_address = name.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    last = [F.substring_index(name, ".", -labels) for labels in (1, 2, 3)]
    is_long = last[1].isin(*two_label_suffixes)
    return hosts.withColumns(
        {
            "domain": F.when(is_address, name)
            .when(is_long, last[2])
            .otherwise(last[1]),
            "suffix": F.when(is_address, "").when(is_long, last[1]).otherwise(last[0]),
        }
    )


def _estimate_prior_strength(groups: DataFrame, parents: Sequence[str]) -> float:
    """The beta-binomial strength that explains how much sibling groups differ beyond chance.

    This is the analysis-of-variance estimate of the correlation within a group, pooled over all
    parents. A correlation of r means a prior worth 1 / r - 1 pages.
    """
    pages = F.col("pages").cast("double")
    bad = F.col("bad").cast("double")
    families = (
        groups.where(pages > 0)
        .groupBy(*parents)
        .agg(
            *alias_columns(
                between=F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages),
                within=F.sum(bad - bad * bad / pages),
                siblings=F.count("*") - 1,
                spare_pages=F.sum(pages - 1),
                weight=F.sum(pages) - F.sum(pages * pages) / F.sum(pages),
            )
        )
        .drop(*parents)
    )
    between, within, siblings, spare_pages, weight = families.groupBy().sum().first()
    if not spare_pages or siblings < 1:
        return MIN_PRIOR_PAGES
    noise = within / spare_pages
    variance = (between - siblings * noise) / weight
    strength = noise / variance if variance > 1e-12 else MAX_PRIOR_PAGES
    return round(min(max(strength, MIN_PRIOR_PAGES), MAX_PRIOR_PAGES), 6)


def _page_weight(strength: float) -> Column:
    """What one of a group's pages says about the parent. All together are worth `strength` + 1."""
    return (strength + 1) / (strength + F.col("pages"))


def _pool_by_parent(
    groups: DataFrame, parents: Sequence[str], strength: float
) -> DataFrame:
    """Each parent's evidence, in which one huge host cannot outvote all of its siblings."""
    sums = {
        name: F.sum(F.col(name) * _page_weight(strength)) for name in ("pages", "bad")
    }
    return groups.groupBy(*parents).agg(*alias_columns(**sums))


def compute_host_reputation(
    outcomes: DataFrame, settings: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Per `host` of some pages with a `url` and a boolean `bad`: its posterior share of bad pages.

    Returns `domain`, `labelled_pages`, `bad_share`, its lower bound `bad_share_bound`, and the
    `count` of rows. A page whose `bad` is null is no evidence, but its host is listed.
    """
    counted = outcomes.groupBy(url_host().alias("host")).agg(
        *alias_columns(count=F.count("*"), pages=F.count("bad"), bad=F.count_if("bad"))
    )
    with temporary_stages(outcomes.sparkSession) as keep:
        groups, levels = (
            _add_domain_and_suffix(counted, settings.two_label_suffixes),
            [],
        )
        for depth in reversed(range(len(HOST_LEVELS))):
            groups = materialize(groups)
            strength = _estimate_prior_strength(groups, HOST_LEVELS[:depth])
            levels.insert(0, (groups, strength))
            groups = _pool_by_parent(groups, HOST_LEVELS[:depth], strength)

        all_pages, all_bad = groups.fillna(0).first()
        prior, parents = F.lit((all_bad + 1) / (all_pages + 2)), None
        for depth, (groups, strength) in enumerate(levels):
            if parents is not None:
                groups = enrich(
                    groups, parents, HOST_LEVELS[:depth], salt_by=HOST_LEVELS[depth]
                )
                # A group's own pages are taken out of its prior, so that they count only once.
                others = F.col("parent_pages") - F.col("pages") * _page_weight(strength)
                prior = (
                    F.col("parent_bad") - F.col("bad") * _page_weight(strength)
                ) / others
            weight, bad = F.col("pages") + strength, F.col("bad") + strength * prior
            posterior = alias_columns(parent_pages=weight, parent_bad=bad)
            parents = groups.select(*HOST_LEVELS[: depth + 1], *posterior)

        share = bad / weight
        bound = share - settings.deviations * F.sqrt(share * (1 - share) / (weight + 1))
        results = alias_columns(
            labelled_pages=F.col("pages"),
            bad_share=share,
            bad_share_bound=F.greatest(bound, F.lit(0.0)),
        )
        return keep(groups.select("host", "domain", *results, "count"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """The `name` and `verdict` of the longest rule that fits. Of equally long ones, block wins."""
    cases = [(F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>"))]
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), *r), reverse=True):
        fits = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        outcome = alias_columns(
            name=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)
        )
        cases.append((fits & F.col("path").startswith(rule.path), F.struct(*outcome)))
    return first_match(cases)


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Judge each page's `url` by the longest rule that fits, or else by its host's reputation.

    `outcomes` are labelled pages as `host_reputation` takes them; they need not be among `pages`.
    Adds `host`, `path`, `rule` (or null), `verdict` (allow or block), `bad_share` and
    `bad_share_bound`, which replace any columns of the same name.

    A URL that is null or lacks '://' has an empty host and path, and all such pages count as one
    host. Repeated rows are each judged and each count. Without outcomes, no host is blocked.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    hosts = compute_host_reputation(
        outcomes.select("url", "bad").union(unlabelled), settings
    )
    rows = pages.select(
        F.struct("*").alias("row"), *alias_columns(host=url_host(), path=url_path())
    )
    rule = _longest_matching_rule(rules)
    is_bad = F.col("bad_share_bound") > settings.max_bad_share
    added = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "verdict": F.coalesce(
            rule["verdict"], F.when(is_bad, "block").otherwise("allow")
        ),
        "bad_share": F.col("bad_share"),
        "bad_share_bound": F.col("bad_share_bound"),
    }
    own = (
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added
    )
    return enrich(rows, hosts, "host", counts=hosts).select(
        *own, *alias_columns(**added)
    )


def is_junk_page(html: Column | str = "html") -> Column:
    """An outcome for pages that nobody has labelled: whether the visible text is not prose.

    That is so if it has under 50 letters, more capitals than small letters, or more than one sign
    that prose doesn't use per 15 letters. A null page has no outcome.
    """
    markup = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
    )

    def judge(text: Column) -> Column:
        def count(characters: str) -> Column:
            return F.length(text) - F.length(
                F.regexp_replace(text, f"[{characters}]++", "")
            )

        letters = F.length(text) - count(r"^\p{L}")
        capitals, signs = count(r"\p{Lu}"), count("!#$%*|~^")
        return (letters < 50) | (capitals > letters / 2) | (signs > letters / 15)

    # As the element of an array, the text is extracted once for all counts.
    return F.transform(F.array(F.regexp_replace(html, markup, " ")), judge)[0]
