"""Synthetic labelled findings for a corpus that has no reviewed findings yet.

Generated credentials and hard negatives are inserted into passages from the corpus, giving known
labels in real context. No value here is or was a working credential.
"""

import json
import re
import string
from random import Random
from uuid import UUID

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    from_json,
    inline,
    length,
    lit,
    regexp_extract_all,
    substr,
)

from supplyops.llm.documents import lot, stored, text_or_empty
from supplyops.llm.secret_scan import CONTEXT_CHARS, FINDING_SCHEMA

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
BASE64_ALPHABET = ALPHANUMERIC + "+/"

# Variable names for secret and non-secret values, and the separators used in assignments.
SECRET_NAMES = "password PASSWORD db_passwd secret client_secret token TOKEN accessToken api_key SECRET_KEY".split()
NON_SECRET_NAMES = "commit sha256 md5 checksum etag request_id uuid version order integrity file note see".split()
ASSIGNMENT_SEPARATORS = ["=", " = ", ' = "', "='", ": ", '": "', " ", " is "]
# API key prefixes and common credential placeholders.
KEY_PREFIXES = ["AKIA", "AIza", "ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "eyJ"]
DUMMY_VALUES = [
    "changeme",
    "YOUR_API_KEY_HERE",
    "xxxxxxxxxxxxxxxx",
    "********",
    "$DB_PASSWORD",
    "os.environ",
    "required",
]
# Paths of hand-written files, and of generated files that contain many checksums.
PATHS = ["", "web", "crawl/page.html", "src/client.py", "config/.env", "docs/guide.md"]
GENERATED_PATHS = ["package-lock.json", "go.sum"]


def generate_seed_findings(docs: DataFrame, n_passages: int = 200) -> DataFrame:
    """Generate one finding of each kind for ``n_passages`` passages, one per sampled document. ``docs`` may be empty."""
    sample_rate = 2 * n_passages / max(docs.count(), 1)
    sampled = docs.filter(lot() < sample_rate).select(
        lot().alias("lot"), _extract_passage().alias("passage")
    )
    passages = [
        row.passage for row in sampled.orderBy("lot", "passage").take(n_passages)
    ] or [""]
    findings = [
        finding
        for i in range(n_passages)
        for finding in _generate_findings(passages[i % len(passages)], Random(i))
    ]
    rows = inline(
        from_json(lit(json.dumps(findings)), f"array<struct<{FINDING_SCHEMA}>>")
    )
    return stored(docs.sparkSession.range(1, numPartitions=1).select(rows))


def _generate_findings(passage: str, rng: Random) -> list[dict]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        value = "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
        return rng.choice([value, value, value, value.upper()])

    def make_finding(
        is_secret: bool,
        prefix: str,
        value: str,
        suffix: str = "",
        paths: list[str] = PATHS,
    ) -> dict:
        before = f"{passage} {prefix}"[-CONTEXT_CHARS:]
        after = f"{suffix} {passage}"[:CONTEXT_CHARS]
        return {
            "path": rng.choice(paths),
            "before": before,
            "value": value,
            "after": after,
            "is_secret": is_secret,
        }

    secret_prefix, non_secret_prefix = (
        rng.choice(names) + rng.choice(ASSIGNMENT_SEPARATORS)
        for names in (SECRET_NAMES, NON_SECRET_NAMES)
    )
    optional_prefix = rng.choice([non_secret_prefix, ""])
    words = rng.choices(re.findall("[a-z]+", passage.lower()) or ["information"], k=20)
    long_word = rng.choice([str.lower, str.lower, str.title, str.upper])("".join(words))
    identifier = rng.choice("_-/").join(words)[: rng.randint(16, 40)]
    password = (
        long_word[: rng.randint(5, 9)].title()
        + rng.choice(["!", "@", "#", ""])
        + random_string(string.digits, 3, 4)
    )
    return [
        make_finding(True, secret_prefix, random_string(HEX, 12, 24)),
        make_finding(True, secret_prefix, random_string(HEX, 24, 64)),
        make_finding(True, secret_prefix, random_string(ALPHANUMERIC, 10, 48)),
        make_finding(True, secret_prefix, random_string(BASE64_ALPHABET, 24, 64)),
        make_finding(True, secret_prefix, password),
        make_finding(
            True, "Authorization: Bearer ", random_string(ALPHANUMERIC, 24, 64)
        ),
        make_finding(
            True, "postgres://app:", random_string(ALPHANUMERIC, 10, 24) + "@localhost"
        ),
        make_finding(
            True,
            optional_prefix,
            rng.choice(KEY_PREFIXES) + random_string(ALPHANUMERIC, 16, 40),
        ),
        make_finding(True, "", random_string(BASE64_ALPHABET, 32, 64)),
        make_finding(True, "", random_string(HEX, 16, 64), " is the access token"),
        make_finding(False, "", long_word[: rng.randint(16, 24)]),
        make_finding(False, optional_prefix, long_word[: rng.randint(8, 40)]),
        make_finding(False, optional_prefix, identifier),
        make_finding(False, "", f"{identifier}_{rng.choice(SECRET_NAMES)}", "="),
        make_finding(False, optional_prefix, random_string(string.digits, 8, 24)),
        make_finding(False, optional_prefix, random_string(HEX, 16, 64)),
        make_finding(False, optional_prefix, str(UUID(int=rng.getrandbits(128)))),
        make_finding(False, non_secret_prefix, random_string(BASE64_ALPHABET, 16, 64)),
        make_finding(
            False,
            optional_prefix,
            random_string(BASE64_ALPHABET, 32, 64),
            paths=GENERATED_PATHS,
        ),
        make_finding(False, secret_prefix, rng.choice(DUMMY_VALUES)),
        make_finding(False, secret_prefix, identifier),
    ]


def _extract_passage() -> Column:
    """Extract plain words from the middle of a text, skipping any with digits or symbols as they may be real secrets."""
    text = text_or_empty()
    excerpt = substr(text, (length(text) / 2).cast("int"), lit(3 * CONTEXT_CHARS))
    return array_join(
        regexp_extract_all(excerpt, lit(r"(?<=\s)\p{L}++[.,]?(?=\s)"), 0), " "
    )
