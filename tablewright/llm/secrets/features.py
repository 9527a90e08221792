"""Regex patterns that detect candidate secrets, and the features the random forest uses to classify them."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns

# A candidate is a value of any length with an optional prefix, such as `password=`. All quantifiers are
# possessive or confined to one token, so matching takes linear time and constant stack space.
_CREDENTIAL_NAME = (
    r"""(?<![\w-])(?=[\w-]++["']?+[ \t]*+[=:])"""
    r"(?=[\w-]*?(?i:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|auth(?:orization)?|credential)s?)(?![a-z]))"
    r"""[\w-]++["']?+[ \t]*+"""
)
_ASSIGNMENT = r"""(?>=>|:=|[=:])(?!//)[ \t]*+(?:"{3}|'{3}|["'])?+"""
_BEARER_SCHEME = r"(?<![\w-])(?i:bearer)[ \t]++"
_CREDENTIAL_PREFIX = rf"(?:{_CREDENTIAL_NAME}{_ASSIGNMENT}(?:(?i:bearer|basic|token)[ \t]++(?=\w))?+|{_BEARER_SCHEME})"
_URL_USER_PREFIX = r"://[^\s/:@]*+:"
PREFIX_PATTERN = rf"""^(?:{_CREDENTIAL_PREFIX}(?:(?<=["'])|(?=[^=]))|{_URL_USER_PREFIX}|{_ASSIGNMENT})?+"""

# A PEM block through its END line or, if truncated, through its last Base64 line.
_PEM_BLOCK = (
    r"-----BEGIN [A-Z0-9 ]++-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----"
    r"""|(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]++(?![^\r\n\\"']))++)"""
)
# All segments of a JSON Web Token.
_JWT = r"(?<![\w-])eyJ[\w-]++(?:\.++[\w-]++)++"
# Everything up to the matching closing quote.
_QUOTED_VALUE = r"""(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')"""
# Everything up to whitespace, a quote, a closing tag, trailing punctuation or the next key-value pair in a list.
_UNQUOTED_VALUE = r"""(?!=)(?:[^\s"'<&;,.)\]]++|<(?!/)|[&;,.)\]]++(?=[^\s"'])(?!(?<=[&;,])[\w-]++[=:]))++"""
# The password in a URL's userinfo, up to the last "@" before the path.
_URL_PASSWORD = r"""[^\s/"]+(?=@)"""
# A single token assigned to a non-credential name, unless it is a plain word after a colon in prose.
_ASSIGNED_VALUE = (
    rf"(?!{_CREDENTIAL_PREFIX})"
    r"(?<![\p{L}]: (?=\p{L}++(?![0-9_!@#$%*+-])))"
    r"[\w!@#$%*+~<][\w!@#$%*+~<>{}/.^-]*+(?:={1,2}+(?![\w\"']))?+"
)
# A token with no prefix: at least 16 characters, with a digit or uppercase letter somewhere after the first.
_BARE_TOKEN = r"(?<![\w+/-])(?=[\w+/-]{16})[\w+/-][a-z_+/-]*+[A-Z0-9][\w+/-]*+(?:={1,2}+(?![\w\"']))?+"
# Valid start positions: "=", ":", a PEM header, or a token that is not an ordinary word in prose.
_CANDIDATE_START = r"(?<!\w(?![=:]|-----))(?=[\w+/=:-])(?![a-zA-Z][a-z]*+(?:[,.\n\P{ASCII}]| \w(?<!earer .)))"
CANDIDATE_PATTERN = (
    rf"{_CANDIDATE_START}(?:{_PEM_BLOCK}|{_JWT}|{_CREDENTIAL_PREFIX}(?:{_PEM_BLOCK}|{_QUOTED_VALUE}|{_UNQUOTED_VALUE})|{_BARE_TOKEN}"
    rf"|{_URL_USER_PREFIX}{_URL_PASSWORD}|{_ASSIGNMENT}{_ASSIGNED_VALUE})"
)
CONTEXT_CHARACTERS = 48

# Common words in identifiers, file names and placeholders.
DICTIONARY = tuple(
    """access account admin api application assets auth backup base bucket build cache change check class client code
    com config connection content context controller create data default delete demo dev docs dummy element enter env
    error event example exception factory fake false field file format get handler hash here home host html http image
    index info input insert item json key lib list load local log main manager max message model module name new none
    null number object option org output page pass path placeholder prod project provider public query read release
    replace report request required resource response result sample secret server service session set settings share
    size src static status store string system table temp test text the this time token true type update url user
    utils value version view with word write your""".split()
)
# Keywords before a value that indicate either a credential or a likely false positive.
CREDENTIAL_WORDS = "pass|pwd|secret|token|key|auth|bearer|basic|credential"
PASSWORD_WORDS = "pass(?:word|wd|phrase|code)|pwd|_pass|_secret"
BENIGN_WORDS = "sha|md5|hash|commit|checksum|digest|etag|revision|uuid|request|trace|version|integrity|public"
# Key prefixes used by well-known services.
KNOWN_PREFIXES = r"(?<![\w+/-])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_|glpat-|xox[abprs]-|sk-|[sr]k_live_|AIza|eyJ)"
PRIVATE_KEY_HEADER = r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY"
TEST_PATHS = "test|spec|fixture|example|sample|mock|docs?/|readme"
SETTINGS_PATHS = (
    r"\.env|conf|secret|credential|settings|deploy|\.ya?ml$|\.ini$|\.properties$"
)


def extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Iterable[str],
) -> Column:
    """Return a struct of numeric features for a candidate, its context and its file path. Nulls count as empty."""
    value, before, after, path = (
        F.coalesce(column, F.lit("")) for column in (value, before, after, path)
    )
    before, after = F.right(before, F.lit(CONTEXT_CHARACTERS)), F.left(
        after, F.lit(CONTEXT_CHARACTERS)
    )
    dictionary_pattern = (
        "|".join(
            map(re.escape, sorted(dictionary, key=lambda word: (-len(word), word)))
        )
        or "$^"
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def match_flag(text: Column, pattern: str) -> Column:
        return text.rlike(pattern).cast("double")

    return F.struct(
        *alias_columns(
            length=length.cast("double"),
            digit_share=match_ratio("[0-9]+"),
            upper_share=match_ratio("[A-Z]+"),
            hex_share=match_ratio("[0-9a-fA-F]+"),
            symbol_share=match_ratio("[^0-9a-zA-Z]+"),
            space_share=match_ratio(" +"),
            class_transitions=match_ratio(
                "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
            ),
            digit_transitions=match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
            repeats=match_ratio(r"(.)(?=\1)"),
            dictionary_coverage=match_ratio(f"(?i){dictionary_pattern}"),
            known_prefix=match_flag(value, f"{KNOWN_PREFIXES}|{PRIVATE_KEY_HEADER}"),
            public_armour=match_flag(value, f"^(?!{PRIVATE_KEY_HEADER})-----BEGIN "),
            is_template=match_flag(value, r"^(?:\$[{(]|\{\{|<|%\w+%$|\$[A-Z_]+$)"),
            is_assigned=match_flag(before, r"""[=:][ \t]*["']?$"""),
            is_label=match_flag(before, r"(?:^|\s)\p{L}+:? $"),
            is_login=match_flag(before, r"://[^\s/:]*:$") * match_flag(after, "^@"),
            is_called=F.greatest(
                match_flag(after, r"^[(\[]"),
                match_flag(value, r"^[a-z_.]{3}[a-zA-Z_.]*+[(\[]"),
            ),
            credential_word_next=match_flag(
                before, rf"(?i)(?:{CREDENTIAL_WORDS})[a-z]*[^\w\n]{{1,5}}$"
            ),
            password_word_next=match_flag(
                before, rf"(?i)(?:{PASSWORD_WORDS})[^\w\n]{{1,5}}$"
            ),
            credential_word_near=match_flag(
                F.concat_ws(" ", before, after), f"(?i){CREDENTIAL_WORDS}"
            ),
            harmless_word_next=match_flag(
                before,
                rf"(?i)(?<![a-z])(?:{BENIGN_WORDS})(?![a-z])[\w-]*[^\w\n]{{1,5}}$",
            ),
            test_path=match_flag(path, f"(?i){TEST_PATHS}"),
            settings_path=match_flag(path, f"(?i){SETTINGS_PATHS}"),
        )
    )
