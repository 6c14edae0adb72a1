import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from shiftledger.llm.queries import URL_RULES
from shiftledger.llm.url_filter import (
    UrlRule,
    label_pages_by_content,
    classify_urls,
    learn_bad_terms,
)
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    make_labels,
    edge_case_rows,
    random_text,
    uses_python_udf,
    table,
)

# All URLs in this file are synthetic.
URL_RULE_CASES = {
    "http://A.Example.NET/en/x?q=/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?x=/en/": ("example.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "https://example.com/de/1#a://b.org/": (
        "example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    "https://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.com/" + "p" * 200_000: ("a.com", "/" + "p" * 200_000, None, "allow"),
}


def make_pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_outcomes(spark, rows):
    return table(spark, rows, url=pa.string(), bad=pa.bool_())


def test_longest_matching_rule_applies_and_unknown_hosts_are_allowed(spark):
    rows = [(page_id, url) for url in URL_RULE_CASES for page_id in (1, 1, None)]
    classified_df = classify_urls(
        make_pages(spark, rows), make_outcomes(spark, []), URL_RULES
    )
    assert row_multiset(classified_df, "host", "path", "rule", "verdict").keys() == set(
        URL_RULE_CASES.values()
    )
    assert classified_df.count() == len(rows)
    assert not uses_python_udf(classified_df)


def test_host_reputation_shrinks_toward_domain_and_suffix_priors(spark):
    rng, outcomes = random.Random(1), []
    domain_rates = {f"d{n}.com": 0.05 for n in range(8)} | {
        "junk.co.uk": 0.95,
        "fine.co.uk": 0.05,
    }
    for domain, domain_rate in (
        domain_rates | {f"d{n}.zip": 0.95 for n in range(8)}
    ).items():
        for host in range(12):
            host_rate = rng.betavariate(40 * domain_rate, 40 * (1 - domain_rate))
            outcomes += [
                (f"http://h{host}.{domain}/", rng.random() < host_rate)
                for _ in range(40)
            ]
    outcomes += [("http://rogue.d0.com/", True)] * 60 + [
        ("http://unlucky.d1.com/", True)
    ]
    outcomes += [(None, True), ("http://h1.d2.com/", None)] * 100
    expected = {
        "http://rogue.d0.com/": "block",
        "http://me@ROGUE.d0.com.:8080/": "block",
        "http://unlucky.d1.com/": "allow",
        "http://h1.d2.com/": "allow",
        "http://new.junk.co.uk/": "block",
        "http://new.fine.co.uk/": "allow",
        "http://new.unseen.zip/": "block",
        "http://new.unseen.com/": "allow",
        "http://10.0.0.1/": "allow",
    }
    classified_df = classify_urls(
        make_pages(spark, enumerate(expected)), make_outcomes(spark, outcomes)
    )
    rows = sorted(classified_df.collect())
    assert [row.verdict for row in rows] == list(expected.values())
    assert all(0 <= row.bad_share_bound < row.bad_share < 1 for row in rows)
    assert rows[3].bad_share < rows[2].bad_share < 0.5


def test_fitted_prior_recovers_true_posterior_mean(spark):
    rng = random.Random(2)
    outcomes = [("http://probe.site.com/", True)] * 10
    for host in range(1500):
        host_rate = rng.betavariate(2, 8)
        outcomes += [
            (f"http://h{host}.site.com/", rng.random() < host_rate) for _ in range(20)
        ]
    (row,) = classify_urls(
        make_pages(spark, [(1, outcomes[0][0])]), make_outcomes(spark, outcomes)
    ).collect()
    assert row.bad_share == pytest.approx((2 + 10) / (10 + 10), abs=0.03)


def test_pages_are_labelled_by_visible_text(spark):
    expected_by_html = {
        "<p>Plain words &amp; more.</p><script>casino('$$$')</script>": False,
        "<p>Best CASINO in town</p>": True,
        "<p>win$$$ now!!!</p>": True,
        "<p>It spills over</p>" + "<" * 100_000: False,
        "<br>": None,
        None: None,
    }
    rows = [(n, str(n), html) for n, html in enumerate(expected_by_html)]
    assert [
        row.bad
        for row in sorted(label_pages_by_content(make_pages(spark, rows)).collect())
    ] == [*expected_by_html.values()]


def test_hierarchical_posteriors_match_python_reference(spark):
    rng, outcomes = random.Random(3), []
    for suffix, domain in ((s, d) for s in range(5) for d in range(6)):
        domain_rate = rng.betavariate(1 + suffix, 4)
        for host in range(rng.randint(1, 6)):
            host_rate = rng.betavariate(
                0.1 + 8 * domain_rate, 0.1 + 8 * (1 - domain_rate)
            )
            host_parts = (f"h{host}", f"d{domain}", f"s{suffix}")
            outcomes += [
                (host_parts, rng.random() < host_rate)
                for _ in range(rng.randint(1, 40))
            ]

    posteriors = {(): (sum(bad for _, bad in outcomes) + 1) / (len(outcomes) + 2)}
    for depth in (1, 2, 3):
        groups = defaultdict(list)
        for host_parts, bad in outcomes:
            groups[host_parts[-depth:]].append(bad)
        group_stats = {
            key: (sum(labels), len(labels), posteriors[key[1:]])
            for key, labels in groups.items()
        }
        overdispersion = sum(
            (k - n * p) ** 2 / (n * p * (1 - p)) - 1 for k, n, p in group_stats.values()
        )
        prior_strength = (len(outcomes) - len(groups)) / overdispersion - 1
        posteriors |= {
            key: (k + prior_strength * p) / (n + prior_strength)
            for key, (k, n, p) in group_stats.items()
        }

    url_outcomes = [
        (f"http://{'.'.join(host_parts)}/", bad) for host_parts, bad in outcomes
    ]
    rows = classify_urls(
        make_pages(spark, enumerate(dict(url_outcomes))),
        make_outcomes(spark, url_outcomes),
    ).collect()
    for row in rows:
        host_parts, z = tuple(row.host.split(".")), 1.6448536269514722
        mean, n = posteriors[host_parts], len(groups[host_parts]) + prior_strength
        margin = z * math.sqrt(4 * n * mean * (1 - mean) + z * z)
        wilson_lower_bound = (2 * n * mean + z * z - margin) / (2 * (n + z * z))
        assert (row.bad_share, row.bad_share_bound) == pytest.approx(
            (mean, wilson_lower_bound)
        )
        assert row.verdict == ("block" if wilson_lower_bound > 0.5 else "allow")
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_host_is_blocked_using_learned_terms(spark):
    rng = random.Random(4)

    def make_text(is_bad):
        return random_text(rng, 40) + is_bad * rng.choice([" Grumbix", " snarflo"])

    docs_df = make_documents(
        spark, [(n, make_text(n % 5 == 0)) for n in range(400)] + edge_case_rows(rng)
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (9001, 1),
        (9002, None),
    ]
    terms = learn_bad_terms(docs_df, make_labels(spark, label_rows))
    assert sorted(terms) == ["grumbix", "snarflo"]
    assert learn_bad_terms(docs_df, make_labels(spark, [])) == []

    page_rows = [
        (n, f"http://h{n % 8}.com/", f"<p>{make_text(n % 8 == 3 or n < 8)}</p>")
        for n in range(240)
    ]
    classified_df = classify_urls(
        make_pages(spark, page_rows),
        label_pages_by_content(make_pages(spark, page_rows), terms),
    )
    assert set(row_multiset(classified_df.filter("verdict = 'block'"), "host")) == {
        ("h3.com",)
    }


def test_rule_order_breaks_ties_and_empty_input_returns_no_rows(spark):
    rules = [UrlRule("allow", "a.com", "/"), UrlRule("block", "com", "/x/")]
    pages_df = make_pages(spark, [(1, "http://a.com/x/")])
    empty_outcomes_df = make_outcomes(spark, [])
    assert classify_urls(pages_df, empty_outcomes_df, rules).first().verdict == "allow"
    assert (
        classify_urls(pages_df, empty_outcomes_df, rules[::-1]).first().verdict
        == "block"
    )
    assert classify_urls(make_pages(spark, []), empty_outcomes_df, rules).count() == 0
