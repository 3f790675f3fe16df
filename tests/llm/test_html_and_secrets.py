"""Main text of pages with misleading names or broken tags, and secrets in the forms in which files hold them."""

import base64
import hashlib
import random
import re
import time

import pytest

from safeplate.llm import html_text, secret_scan

WEIGHTS = {html_text.WORD: 0.5}
NAV = "<nav><a href='/'>Home</a> <a href=/x>More</a></nav>"
FIRST = "<h1>A title</h1><p>" + "first " * 60 + "</p><p>The &eacute;nd</p>"
FIRST_TEXT = "A title\n" + " ".join(["first"] * 60) + "\nThe énd"
SECOND = "<p>" + "second " * 40 + "</p>"
COMMENTS = "<div class='comments'>" + "<p>I say so too and more</p>" * 40 + "</div>"


@pytest.mark.parametrize(("page", "text"), [
    (f"<body>{NAV}<article class='post category-social'>{FIRST}</article></body>", FIRST_TEXT),
    (f"<body><div class='layout sidebar-right'>{NAV}<article>{FIRST}</article><div class=sidebar>a b c</div></div></body>", FIRST_TEXT),
    (f"<body><form action='/'>{NAV}<article>{FIRST}</article><footer>by us</footer></form></body>", FIRST_TEXT),
    (f"<body>{NAV}<article>{FIRST}</article><div class=ad>buy now</div><article>{SECOND}</article>{NAV}</body>",
     FIRST_TEXT + "\n" + " ".join(["second"] * 40)),
    (f"<body>{NAV}<article>{FIRST}</article>{COMMENTS}</body>", FIRST_TEXT),
    (f"<body><div><a>x</a><a>y</a><a>z</a><a>v</a><a>w</a></div><div>{FIRST}</div><div><a>p</a><a>q</a><a>r</a></div></body>", FIRST_TEXT),
    (f"<article>{FIRST.replace('<p>', '<p title=unclosed > ', 1)}<a href='x>y'></a>", FIRST_TEXT),
    (f"<article>{FIRST}<script>if (a < b) '</p>'</script><!-- <p>no</p> --></article>", FIRST_TEXT),
    ("", ""), (None, ""), ("<", "<"), (NAV, ""), ("<p>", ""),
])
def test_the_article_is_whole_whatever_surrounds_it(page, text):
    assert html_text.main_text(page, WEIGHTS) == text


def test_best_stretch_is_that_of_a_search_over_all():
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 30))]
        first, last = html_text.best_stretch(scores)
        assert sum(scores[first:last]) == max([0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))])


@pytest.mark.parametrize("part", ['<a "', '<a href="x>', "<b '\"", "<!--", "<", "</p>"])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)), WEIGHTS)
    assert time.process_time() - start < 10


def element(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


# The keys and tokens here are made up for these tests: random bytes in the right structure.
def made_up_key(seed: int) -> str:
    rng = random.Random(seed)
    numbers = [element(2, bytes([1]) + rng.randbytes(n)) for n in (128, 3, 127, 64, 64, 64, 64, 63)]
    return base64.b64encode(element(0x30, element(2, b"\0"), *numbers)).decode()


@pytest.mark.parametrize(("before", "line_break", "after"), [
    ("-----BEGIN RSA PRIVATE KEY-----\n", "\n", "\n-----END RSA PRIVATE KEY-----"),
    ('{"key": "-----BEGIN RSA PRIVATE KEY-----\\n', "\\n", '\\n-----END RSA PRIVATE KEY-----\\n"}'),
    ("KEY='-----BEGIN RSA PRIVATE KEY-----\\r\\n", "\\r\\n", "\\r\\n-----END"),
    ("tls:\n  key: |\n    -----BEGIN RSA PRIVATE KEY-----\n    ", "\n    ", "\n    -----END RSA PRIVATE KEY-----\n"),
    ("AnOrdinaryLongIdentifier\n", "\r\n", "\nmore text"),
])
def test_private_keys_are_found_as_files_hold_them(before, line_break, after):
    key = made_up_key(1)
    lines = line_break.join(key[i : i + 64] for i in range(0, len(key), 64))
    found = [s for s in secret_scan.find_secrets(before + lines + after) if s[0] == "private_key"]
    assert found == [("private_key", len(before), len(before + lines))]
    assert not [s for s in secret_scan.find_secrets(before + lines[:300] + after) if s[0] == "private_key"]


def test_a_token_is_found_behind_other_dotted_names():
    part = [base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"made up"}', b"0" * 32)]
    text = "see longhostname.example." + ".".join(part)
    assert secret_scan.find_secrets(text) == [("signed_token", len("see longhostname.example."), len(text))]


@pytest.mark.parametrize("part", ["a", "eyJ", "ab.", "AKIA", "token ", "MIIEvQIBADANBgkq\n", "abcdefghijklmnop\n"])
def test_long_runs_take_linear_time(part):
    start = time.process_time()
    secret_scan.find_secrets(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10


def test_registered_columns_match_plain_patterns(spark, sf001):
    patterns = {"assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"(AKIA)([A-Z0-9]+)", "hex": r"()([0-9a-f]+)"}
    least = {"assign": 12, "access": 14, "hex": 16}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = secret_scan.document_secrets(spark, sf001).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, texts[row.doc_id], re.ASCII) if len(m[2]) >= least[kind]]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[2] == k for s in spans) for k in patterns]
        assert set(listed.split(",")) - {""} <= set(row.spans.split(","))
