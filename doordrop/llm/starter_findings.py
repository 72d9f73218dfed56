"""Synthetic labelled findings for bootstrapping a secret scanner until reviewed findings are available.

Findings are generated by rules based on public credential formats and common false positives. Every value is
derived from a hash of its row number, so none is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doordrop.functions.sql import (
    Sql,
    with_columns,
    with_column_no_pushdown,
    literal,
    struct,
)
from doordrop.llm.text import let
from doordrop.sources.scratch import materialize

# Common words in code identifiers. These supplement any dictionary extracted from a corpus.
CODE_WORDS = (
    "access",
    "account",
    "admin",
    "cache",
    "client",
    "config",
    "data",
    "default",
    "dragon",
    "factory",
    "file",
    "handler",
    "here",
    "index",
    "local",
    "manager",
    "master",
    "name",
    "orange",
    "output",
    "provider",
    "request",
    "response",
    "server",
    "service",
    "session",
    "string",
    "summer",
    "user",
    "value",
    "winter",
)

# Text that precedes a value, grouped by the type of value it suggests.
_CREDENTIAL_PREFIXES = (
    'api_key = "',
    "API_KEY=",
    "Authorization: Bearer ",
    "aws_secret_access_key = ",
    '"client_secret": "',
    "DB_PASSWORD=",
    "password: ",
    "postgres://admin:",
    "secret = '",
    'token = "',
    "?access_token=",
    "the key is ",
    'password = "',
    "DB_PASSWORD = ",
    "'pwd' => '",
)
_DIGEST_PREFIXES = (
    'checksum = "',
    "commit ",
    'etag: "',
    '"id": "',
    "md5=",
    "request_id=",
    "revision ",
    "sha256:",
)
_NEUTRAL_PREFIXES = ("", "", "", "", "see ", 'name = "', "class=", "title: ")
_SUFFIXES = ("", " ", '" ', '",\n', "\n", ". ")
_SAMPLE_PATHS = ("docs/setup.md", "examples/login.py", "tests/fixtures/users.json")
_OTHER_PATHS = (
    "",
    ".env",
    "config/production.yml",
    "crawl",
    "deploy/run.sh",
    "forum",
    "src/client.py",
)


def generate_starter_findings(
    spark: SparkSession, dictionary: Sequence[str] = CODE_WORDS, num_rows: int = 5500
) -> DataFrame:
    """Return a materialized DataFrame of ``num_rows`` findings, with context words drawn from ``dictionary``.

    The result is training data for :func:`doordrop.llm.secret_scan.fit_secret_model`.
    """
    hex_strings = [
        "left(hexes, 32)",
        "left(hexes, 40)",
        "upper(left(hexes, 40))",
        "left(hexes, 64)",
    ]
    uuid = "regexp_replace(left(hexes, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')"
    opaque_tokens = [
        *hex_strings,
        uuid,
        "left(letters, 20 + spare)",
        "concat(left(encoded, 43), '=')",
    ]
    known_credential_formats = [
        "concat('AKIA', upper(left(letters, 16)))",
        "concat('AIza', left(letters, 35))",
        "concat('ghp_', left(letters, 36))",
        "concat('sk_live_', left(letters, 24))",
        "concat('xoxb-', left(digits, 12), '-', left(letters, 24))",
        "concat('eyJ', left(letters, 33), '.eyJ', reverse(letters), '.', right(letters, 43))",
        "concat('-----BEGIN PRIVATE KEY-----', repeat(concat(chr(10), encoded), 1 + spare))",
        r"concat('-----BEGIN PGP PRIVATE KEY BLOCK-----\n', repeat(concat('\n', encoded), 1 + spare))",
        r"concat('-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n', repeat('\n' || encoded, 1 + spare))",
    ]
    symbol = "substring('&,;=#%@!?', 1 + spare % 9, 1)"
    passwords = [
        "concat(initcap(word[0]), left(digits, 3 + spare % 3), '!')",
        "left(letters, 9 + spare % 8)",
        "concat(left(letters, 1 + spare % 3), left(digits, 1), right(letters, 3 + spare % 2))",
        f"concat(left(letters, 3 + spare % 7), {symbol}, right(letters, 2 + spare % 5))",
        f"concat(translate(initcap(word[0]), 'aeio', '4310'), {symbol}, left(letters, 1 + spare % 8))",
        "concat(word[0], left(digits, 1 + spare % 4))",
    ]
    config_values = [
        "word[0]",
        "initcap(left(word[0], 2 + spare % 6))",
        "left(word[0], 1 + spare % 4)",
        "array('true', 'false', 'null', 'None', 'required', 'string')[spare % 6]",
        "left(digits, 1 + spare % 4)",
        "concat(left(digits, 1), '.', right(digits, 1 + spare % 2))",
        "concat_ws(' ', initcap(word[0]), slice(word, 2, 1 + spare % 3))",
        "concat('https://', word[0], '.org/', word[1])",
        "concat('/', word[0], '/', word[1], '.pem')",
    ]
    placeholders = [
        "concat('your_', word[0], '_key_here')",
        "concat('<', upper(word[0]), '_TOKEN>')",
        "concat('$', '{', upper(word[0]), '_', upper(word[1]), '}')",
        "repeat('x', 12 + spare)",
        "repeat('0', 12 + spare)",
        "concat(word[0], '.get_', word[1], '()')",
    ]
    identifiers = [
        "array_join(slice(word, 1, 2 + spare % 3), '')",
        "initcap(array_join(slice(word, 1, 3), ''))",
        "upper(array_join(slice(word, 1, 3), ''))",
        "concat(word[0], initcap(word[1]), initcap(word[2]))",
        "array_join(slice(word, 1, 4), substring('_-/', 1 + spare % 3, 1))",
    ]
    benign_values = [
        *identifiers,
        "left(digits, 12 + spare % 9)",
        "concat(word[0], '.', left(digits, 2), '@', word[1], '.org')",
    ]
    all_paths = _SAMPLE_PATHS + _OTHER_PATHS
    cases = [
        _generate_finding(
            opaque_tokens, _CREDENTIAL_PREFIXES, all_paths, is_secret=True
        ),
        _generate_finding(
            known_credential_formats,
            _CREDENTIAL_PREFIXES + _NEUTRAL_PREFIXES,
            all_paths,
            is_secret=True,
        ),
        _generate_finding(
            passwords, _CREDENTIAL_PREFIXES, _OTHER_PATHS, is_secret=True
        ),
        _generate_finding(
            passwords[1:], _CREDENTIAL_PREFIXES, all_paths, is_secret=True
        ),
        _generate_finding(
            config_values, _CREDENTIAL_PREFIXES, all_paths, is_secret=False
        ),
        _generate_finding(
            config_values + passwords,
            _NEUTRAL_PREFIXES[-3:] + _DIGEST_PREFIXES,
            all_paths,
            is_secret=False,
        ),
        _generate_finding(
            passwords[:1], _CREDENTIAL_PREFIXES, _SAMPLE_PATHS, is_secret=False
        ),
        _generate_finding(
            placeholders + identifiers[3:],
            _CREDENTIAL_PREFIXES,
            all_paths,
            is_secret=False,
        ),
        _generate_finding(opaque_tokens, _DIGEST_PREFIXES, all_paths, is_secret=False),
        _generate_finding(
            [*hex_strings, uuid], _NEUTRAL_PREFIXES, all_paths, is_secret=False
        ),
        _generate_finding(benign_values, _NEUTRAL_PREFIXES, all_paths, is_secret=False),
    ]
    words = f"split({literal(' '.join(dictionary))}, ' ')"
    seed_df = with_columns(
        spark.range(num_rows, numPartitions=1),
        hexes="sha2(string(id), 512)",
        encoded="base64(unhex(sha2(string(id), 384)))",
        spare="int(pmod(xxhash64(id, 'spare'), 25))",
        word=f"transform(sequence(0, 7), slot -> {words}[int(pmod(xxhash64(id, slot), {len(dictionary)}))])",
    )
    seed_df = with_columns(
        seed_df,
        letters="translate(encoded, '+/', '')",
        digits="translate(hexes, 'abcdef', '')",
    )
    # ``let`` makes Spark interpret the large CASE expression. Codegen would cost far more than evaluating so few rows.
    finding_expr = let("chosen", _random_expr(cases, "case"), "chosen")
    return materialize(
        with_column_no_pushdown(seed_df, "finding", finding_expr).select("finding.*")
    )


def _generate_finding(
    value_exprs: Sequence[Sql],
    prefixes: Sequence[str],
    paths: Sequence[str],
    is_secret: bool,
) -> Sql:
    return struct(
        value=_random_expr(value_exprs, "value"),
        before=f"concat_ws(' ', word[4], word[5], {_random_literal(prefixes, 'lead')})",
        after=f"concat({_random_literal(_SUFFIXES, 'trail')}, word[6], ' ', word[7])",
        path=_random_literal(paths, "path"),
        is_secret=literal(is_secret),
    )


def _random_index(num_choices: int, salt: str) -> Sql:
    return f"int(pmod(xxhash64(id, {literal(salt)}), {num_choices}))"


def _random_literal(texts: Sequence[str], salt: str) -> Sql:
    return f"{literal(texts)}[{_random_index(len(texts), salt)}]"


def _random_expr(exprs: Sequence[Sql], salt: str) -> Sql:
    branches = " ".join(f"WHEN {i} THEN {expr}" for i, expr in enumerate(exprs))
    return f"CASE {_random_index(len(exprs), salt)} {branches} END"
