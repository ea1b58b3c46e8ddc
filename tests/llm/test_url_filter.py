"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

import re

import numpy as np
import pytest

from claimwright.llm import jobs, url_filter
from claimwright.llm.url_filter import (
    UrlRule,
    filter_urls,
    compute_host_reputation,
    is_junk_page,
)
from claimwright.operators.shaping import create_local_df
from tests.llm import corpus
from tests.support import force_large_table_paths, column, load, get_physical_plan, rows


def pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def outcomes(spark, host_counts):
    """Build a DataFrame of labelled pages from a mapping of host to (bad, total) page counts."""
    labelled_pages = [
        (f"http://{host}/{page}", page < bad_count)
        for host, (bad_count, total_count) in host_counts.items()
        for page in range(total_count)
    ]
    return create_local_df(spark, labelled_pages, "url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "x://a.com/de/?u=http://b.org/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*jobs.URL_RULES, UrlRule("allow", "tie.net"), UrlRule("block", "tie.net")]
    pages_df = corpus.with_conflicting_columns(pages(spark, [*expected, None]))
    results = filter_urls(pages_df, outcomes(spark, {}), rules).collect()
    assert len(results) == len(expected) + 1 and all(
        row.row == "mine" for row in results
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected
    assert filter_urls(pages_df.limit(0), outcomes(spark, {})).collect() == []


def test_host_reputation_shrinks_toward_domain_prior(spark):
    host_counts = {f"h{n}.spam.co.uk": (18, 20) for n in range(6)}
    host_counts |= {
        f"h{n}.{domain}": (1, 20)
        for n in range(6)
        for domain in ("fine.co.uk", "fine.com")
    }
    host_counts |= {"unlucky.fine.com": (2, 2), "hacked.fine.com": (290, 300)}
    hosts = [
        "new.spam.co.uk",
        "new.fine.co.uk",
        "unlucky.fine.com",
        "hacked.fine.com",
        "unseen.io",
    ]
    urls = [f"https://{host}/" for host in hosts] + ["https://hacked.fine.com/fr/"]
    with force_large_table_paths(spark):
        result_df = filter_urls(
            pages(spark, urls), outcomes(spark, host_counts), jobs.URL_RULES
        )
        verdicts = column(result_df.orderBy("page_id"), "verdict")
    assert verdicts == ["block", "allow", "allow", "block", "allow", "allow"]


def test_single_host_posterior_matches_manual_calculation(spark):
    [host] = compute_host_reputation(
        outcomes(spark, {"me@www.a.com.:8080": (6, 8)})
    ).collect()
    # Effective sample size of 8 pages: 12/5 for the domain, 18/11 for the suffix, 27/20 globally.
    posterior_mean = (6 + 2 * (0.75 * 1.35 + 1) / (1.35 + 2)) / 10
    assert (host.domain, host.labelled_pages, host.bad_share) == (
        "a.com",
        8,
        pytest.approx(posterior_mean),
    )
    assert host.bad_share_bound == pytest.approx(
        posterior_mean - 1.645 * (posterior_mean * (1 - posterior_mean) / 11) ** 0.5
    )


def test_prior_strength_is_recovered_from_beta_binomial_draws(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    samples = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(3, 9, 4000)).tolist())
    groups_df = create_local_df(spark, samples, "pages long, bad long")
    assert url_filter._estimate_prior_strength(groups_df, []) == pytest.approx(
        12, rel=0.12
    )


def test_flags_junk_pages(spark):
    text = "Plain sentences, written for people to read. " * 4
    bodies = [
        text,
        text.upper(),
        text.replace(" ", " | "),
        "Hi",
        f"<script>{text}</script>",
    ]
    html_rows = [
        (f"<style>A{{B:#FFF}}</style><P CLASS='X'>{body}&amp;</P>",) for body in bodies
    ]
    result_df = create_local_df(spark, [*html_rows, (None,)], "html string").select(
        is_junk_page().alias("bad")
    )
    assert column(result_df, "bad") == [False, True, True, True, True, None]


def test_job_classifies_every_page_without_python_udfs(spark, medium_dir):
    result_df = jobs.url_verdicts(spark, medium_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    page_ids = sorted(load(medium_dir, "pages")["page_id"].to_pylist())
    assert [row[0] for row in rows(result_df)] == page_ids
