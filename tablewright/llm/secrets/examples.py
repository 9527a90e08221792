"""Synthetic labelled findings to train on until a team has labelled its own. All values are generated from hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.secrets.features import DICTIONARY
from tablewright.sources.scratch import stage

# Value templates, as SQL expressions over random columns: `hex`, `mixed` (alphanumeric), `spiky` (alphanumeric plus
# punctuation), `digits`, `babble` (pronounceable letters), `prose`, `lines` (Base64), the dictionary words `one`,
# `two` and `three`, and an integer `n` from 0 to 23.
_PEM_TEMPLATE = "'-----BEGIN {0}-----\\n' || lines || '\\n-----END {0}-----'"
_PRIVATE_KEYS = [
    _PEM_TEMPLATE.format(f"{kind}PRIVATE KEY")
    for kind in ("", "RSA ", "EC ", "OPENSSH ")
]
_PUBLIC_KEYS = [
    _PEM_TEMPLATE.format(kind)
    for kind in ("CERTIFICATE", "PUBLIC KEY", "PGP SIGNATURE")
]
_VENDOR_TOKENS = [
    "'AKIA' || upper(left(mixed, 16))",
    "'AKIA' || upper(left(translate(mixed, '0123456789', ''), 16))",
    "'ghp_' || left(mixed, 36)",
    "'xoxb-' || left(digits, 11) || '-' || left(mixed, 24)",
    "'sk_live_' || left(mixed, 24)",
    "'AIza' || left(mixed, 35)",
    "concat_ws('.', 'eyJ' || left(mixed, 17 + n), 'eyJ' || repeat(mixed, 1 + n % 4), right(mixed, 43))",
]
_RANDOM_TOKENS = [
    "left(hex, 12 + n)",
    "left(hex, 40)",
    "hex",
    "upper(left(hex, 16 + 2 * n))",
    "left(mixed, 16 + n)",
    "repeat(mixed, 1 + n)",
]
_PASSWORDS = [
    "left(mixed, 8 + n div 2)",
    "left(mixed, 2 + n % 4) || left(digits, 1)",
    "left(spiky, 6 + n)",
    "initcap(left(babble, 7)) || left(digits, 3) || '!'",
    "left(hex, 18 + n) || '###'",
]
_WORDS = ["left(babble, 2 + n div 2)", "initcap(left(babble, 3 + n div 3))"]
_WEAK_PASSWORDS = [
    "left(babble, 4 + n div 2)",
    "initcap(left(babble, 4 + n div 3))",
    "left(babble, 4 + n div 4) || left(digits, 1 + n % 3)",
    "left(digits, 4 + n % 5)",
]
_PASSPHRASES = [
    "concat_ws(' ', left(babble, 3 + n % 5), substr(babble, 11, 5), substr(babble, 21, 2 + n div 3))"
]
_ANY_CHARACTERS = [
    "left(translate(spiky, 'BbCcDd', ' ./-_['), 5 + 3 * n)",
    "repeat(translate(spiky, 'B', ' '), 1 + n)",
]
_PLACEHOLDERS = [
    "one",
    "initcap(one)",
    "substr('|>{[', 1 + n % 4, 1)",
    "'$' || upper(one || '_' || two)",
    "'{{ ' || one || ' }}'",
    "left(babble, 3 + n % 5) || '.' || one || substr('([', 1 + n % 2, 1)",
    "concat_ws('_', 'your', one, two, 'here')",
    "upper(concat_ws('_', one, two, three))",
    "'$' || '{' || upper(one || '_' || two) || '}'",
    "'<' || one || '-' || two || '>'",
    "repeat(substr('xX*0', 1 + n % 4, 1), 8 + n)",
    "one || two",
    "concat_ws('.', one, two, three)",
]
_BENIGN_VALUES = [
    "one || initcap(two) || initcap(three) || left(digits, n % 3)",
    "concat_ws('/', one, two, 'v' || n, three)",
    "concat_ws('-', one, two, 2000 + n, left(digits, 2))",
    "left(digits, 10 + n)",
    "upper(left(babble, 16 + n))",
    "left(babble, 2 + n) || initcap(right(babble, 14))",
    "left(babble, 6 + n)",
    "concat_ws('.', n, left(digits, 2), right(digits, 3))",
    "repeat(left(mixed, 2 + n), 40)",
]
_SHORT_CODES = ["left(digits, 1 + n % 3)", "left(mixed, 1 + n % 7)"]
_UUIDS = [
    "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 4), right(hex, 12))"
]

# Context templates. The braces mark where the value is inserted.
_CREDENTIAL_CONTEXTS = [
    "password={} ",
    'token = "{}" ',
    "API_KEY={}\n",
    '"client_secret": "{}",',
    "db_pass: {}\n",
    "Authorization: Bearer {}\n",
    "postgres://app:{}@db.example.com/shop",
    "?access_token={}&page=2",
    "secret_key => '{}',",
    "Authorization: Basic {}\n",
]
_QUOTED_PASSWORD_CONTEXTS = ['password="{}"\n', '"passphrase": "{}",', "PWD = '{}' "]
_PASSWORD_CONTEXTS = [
    *_QUOTED_PASSWORD_CONTEXTS,
    "password: {}\n",
    "Password: {} ",
    "DB_PASSWD={}\n",
    "ftp://me:{}@example.com/",
]
_LABEL_CONTEXTS = [
    "key: {} ",
    "the secret: {}.",
    "Token: {}, ",
    "bearer {} ",
    "pass: {} ",
    '"key": "{}",',
    "key={}&",
]
_CHECKSUM_CONTEXTS = [
    "commit {}\n",
    "sha256: {} ",
    'checksum = "{}"\n',
    "request_id={} ",
    '"etag": "{}",',
    "public_key={}\n",
]
_SETTING_CONTEXTS = [
    "name={} ",
    'title = "{}"\n',
    "result = {}(",
    '"kind": "{}",',
    "?utm_source={}&page=2",
    "at 12:{} ",
]
_NEAR_CREDENTIAL_CONTEXTS = [
    "user={}&password=",
    "token=x&page={} ",
    "password=x\nhost = {}\n",
]
_PROSE_CONTEXTS = [" {} ", ", {}.\n", "\n{} "]

# (is_secret, value templates, contexts): the label depends on both the value's format and its context.
_CASES = [
    (True, _VENDOR_TOKENS, _CREDENTIAL_CONTEXTS + _SETTING_CONTEXTS),
    (True, _VENDOR_TOKENS, _PROSE_CONTEXTS),
    (
        True,
        _PRIVATE_KEYS,
        _PROSE_CONTEXTS + _CREDENTIAL_CONTEXTS[:4] + _SETTING_CONTEXTS[:2],
    ),
    (True, _WEAK_PASSWORDS, _PASSWORD_CONTEXTS),
    (True, _PASSPHRASES + _PASSWORDS + _ANY_CHARACTERS, _QUOTED_PASSWORD_CONTEXTS),
    (True, _RANDOM_TOKENS + _UUIDS, _CREDENTIAL_CONTEXTS),
    (True, _PASSWORDS, _CREDENTIAL_CONTEXTS),
    (False, _PLACEHOLDERS, _CREDENTIAL_CONTEXTS),
    (False, _RANDOM_TOKENS + _UUIDS, _CHECKSUM_CONTEXTS + _PROSE_CONTEXTS),
    (False, _BENIGN_VALUES + _PLACEHOLDERS, _SETTING_CONTEXTS),
    (False, _BENIGN_VALUES, _PROSE_CONTEXTS),
    (
        False,
        _PUBLIC_KEYS,
        _PROSE_CONTEXTS + _CREDENTIAL_CONTEXTS[:4] + _SETTING_CONTEXTS[:2],
    ),
    (False, _WORDS + _PASSPHRASES, _LABEL_CONTEXTS),
    (False, _PLACEHOLDERS, _PASSWORD_CONTEXTS),
    (
        False,
        _WORDS + _WEAK_PASSWORDS + _SHORT_CODES,
        _SETTING_CONTEXTS + _NEAR_CREDENTIAL_CONTEXTS,
    ),
]
_COMMON_PATHS = [
    "",
    "web",
    "src/app/client.py",
    "notes/meeting.txt",
    "deploy/values.yaml",
    "tests/test_login.py",
]
_PATHS_BY_LABEL = {
    True: [*_COMMON_PATHS, ".env", "config/production.ini"],
    False: [*_COMMON_PATHS, "docs/setup.md", "README.md"],
}


def starter_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate common kinds of true and false positives, with the columns that ``SecretModel.fit`` expects."""

    def random_int(salt: str, upper_bound: int | Column) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(seed), F.lit(salt)), F.lit(upper_bound)
        ).cast("int")

    def random_choice(salt: str, options: Column) -> Column:
        return F.get(options, random_int(salt, F.size(options)))

    digest = F.sha2(F.concat_ws("/", "id", F.lit(seed)), 512)
    alphanumeric = F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")
    dictionary = F.split(F.lit(" ".join(DICTIONARY)), " ")
    random_df = spark.range(count, numPartitions=1).select(
        "id",
        *alias_columns(
            case=random_int("case", len(_CASES)),
            n=random_int("n", 24),
            hex=F.left(digest, F.lit(64)),
            mixed=alphanumeric,
            spiky=F.translate(alphanumeric, "AEIOUaeiouYy", "&(!#%*)+,;?@"),
            lines=F.base64(F.unhex(F.repeat(digest, 1 + random_int("lines", 12)))),
            digits=F.translate(digest, "abcdef", ""),
            babble=F.translate(digest, "0123456789abcdef", "eeaaoiuttnnrshld"),
            prose=F.translate(
                F.reverse(digest), "0123456789abcdef", "   eeaoitnnrshld"
            ),
            **{
                name: random_choice(name, dictionary)
                for name in ("one", "two", "three")
            },
        ),
    )
    labels, value_templates, contexts = zip(*_CASES)
    values = F.expr(
        f"array({', '.join('array(' + ', '.join(options) + ')' for options in value_templates)})"
    )
    context = random_choice("place", F.get(F.lit(list(contexts)), "case"))
    findings = random_df.select(
        *alias_columns(
            value=random_choice("shape", F.get(values, "case")),
            before=F.concat(
                F.expr("left(prose, 40)"),
                F.lit(" "),
                F.substring_index(context, "{}", 1),
            ),
            after=F.concat(
                F.substring_index(context, "{}", -1), F.expr("right(prose, 40)")
            ),
            path=random_choice(
                "path",
                F.get(F.lit([_PATHS_BY_LABEL[label] for label in labels]), "case"),
            ),
            is_secret=F.get(F.lit(list(labels)), "case"),
        )
    )
    return stage(findings)
