"""What personal data looks like: the kinds of candidate spans, and the labelers that vote on them.

Rules are SQL on a match `m`, as `spans.matches` describes it. Patterns use possessive quantifiers
and start only where a run starts. That changes no match, but keeps the regex engine linear and off
the call stack on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from clickframe.functions.sql import literal
from clickframe.llm.spans import let

# Gazetteers: common given names and surnames, street types, mail providers, and words indicating that a
# name or mailbox belongs to a location, an organization or a role account.
GIVEN_NAMES = """ahmed alice ana andrea anna anne antonio barbara carlos carmen charles daniel david elizabeth emily
    emma fatima francisco hans james jean jennifer jessica john jose josé joseph juan julia karen laura linda luis
    manuel maria maría marie mary michael michel mohammed olivia patricia paul peter pierre priya richard robert
    sarah sophie susan thomas ursula wei william"""
SURNAMES = """anderson bernard brown chen davis dubois fernández fischer garcia garcía gonzalez gonzález johnson jones
    khan kim lee lopez lópez martin martinez martínez miller moreau müller nguyen patel rodriguez rodríguez schmidt
    schneider singh smith taylor wang weber williams wilson"""
STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane place road rd square street terrace way"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo yandex"
IMPERSONAL_WORDS = """admin airport bank city college commons company corporation county foundation hospital inc info
    institute license ltd museum noreply postmaster river sales school states support university webmaster"""

# Context words indicating that the following number is a technical identifier rather than PII.
TECHNICAL_WORDS = "build chapter invoice isbn model order part release section serial sku ticket tracking version"


def _build_word_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _rlike(expr: str, pattern: str) -> str:
    return f"({expr} RLIKE {literal(pattern)})"


def _matches_gazetteer(*gazetteers: str) -> str:
    return _rlike("m.value", _build_word_pattern(" ".join(gazetteers)))


_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_LUHN_TERM = "IF(i % 2 = 0, int(c), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)])"
_LUHN_SUM = f"aggregate(transform(split(reverse(d), ''), (c, i) -> {_LUHN_TERM}), 0, (a, b) -> a + b)"
_IS_CARD = let(
    "d",
    _DIGITS,
    f"IF(length(d) >= 12 AND length(d) <= 19, {_LUHN_SUM} % 10 = 0, false)",
)
_IS_IP = _rlike("m.value", r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$))++$")
_IS_PHONE = let("n", f"length({_DIGITS})", "n >= 9 AND n <= 15")
_MOD_97_STEP = "(rest, c) -> (rest * IF(c <= '9', 10, 100) + int(conv(c, 36, 10))) % 97"
_IS_IBAN = let(
    "d",
    "replace(m.value, ' ')",
    f"aggregate(split(substr(d, 5) || left(d, 4), ''), 0, {_MOD_97_STEP}) = 1",
)

_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+"
_MAIL_CUES = "contact email mail reach write"
_PHONE_CUES = "call cell fax mobile phone tel telephone"


@dataclass(frozen=True)
class PiiRule:
    """Rule whose `pattern` yields PII candidates. With `is_base`, a candidate is reported if and only if well formed."""

    pattern: str
    only_if: str = "has_digit"
    well_formed: str = "NULL"
    listed: str = "false"
    cues: str = ""
    needs_cue: bool = False
    is_base: bool = False


PII_RULES = {
    "email": PiiRule(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        only_if="contains(text, '@')",
        well_formed="true",
        listed=_matches_gazetteer(MAIL_PROVIDERS, GIVEN_NAMES, SURNAMES),
        cues=_MAIL_CUES,
        is_base=True,
    ),
    "ip": PiiRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        well_formed=_IS_IP,
        cues="address client host ip",
        is_base=True,
    ),
    "card": PiiRule(
        r"[0-9](?:[ -]?[0-9])++",
        well_formed=_IS_CARD,
        cues="amex card mastercard visa",
        is_base=True,
    ),
    "phone": PiiRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=_IS_PHONE,
        cues=_PHONE_CUES,
        is_base=True,
    ),
    "masked_email": PiiRule(
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        only_if="contains(text, 'at]') OR contains(text, 'at)')",
        well_formed="true",
        listed=_matches_gazetteer(MAIL_PROVIDERS, GIVEN_NAMES, SURNAMES),
        cues=_MAIL_CUES,
    ),
    "local_phone": PiiRule(
        r"(?<![\w+])(?<!\+[0-9]{1,3}[ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        well_formed=_rlike(_DIGITS, "^[2-9]..[2-9]"),
        cues=_PHONE_CUES,
    ),
    "national_id": PiiRule(
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        well_formed="NOT " + _rlike("m.value", "^(?:000|666|9)|-00-|0000$"),
        cues="security social ssn taxpayer",
    ),
    "iban": PiiRule(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        well_formed=_IS_IBAN,
        cues="account iban transfer",
    ),
    "birth_date": PiiRule(
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="birth birthday born dob geboren nacida nacido né née",
        needs_cue=True,
    ),
    "address": PiiRule(
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}",
        listed=_matches_gazetteer(STREET_TYPES),
        cues="address lives resides ship",
    ),
    "name": PiiRule(
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:Ask|Call|Contact|Dear|Dr|Hello|Hi|Mr|Mrs|Ms|Thanks|The) )"
        rf"{_CAPITALISED_WORD}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD}){{1,2}}(?!\p{{L}})",
        only_if="true",
        listed=_matches_gazetteer(GIVEN_NAMES, SURNAMES),
        cues="dear dr frau herr madame monsieur mr mrs ms prof señor señora signed sincerely",
    ),
}


def _is_preceded_by(words: str, max_gap: int) -> str:
    """Build a SQL predicate that checks if one of `words` precedes the match, with at most `max_gap` words between."""
    return _rlike(
        "m.before",
        rf"{_build_word_pattern(words)}(?:\P{{L}}++\p{{L}}++){{0,{max_gap}}}\P{{L}}*$",
    )


# Each labeling function maps a rule to a SQL vote expression: 1 for PII, -1 for not PII, 0 to abstain.
LABELING_FUNCTIONS: dict[str, Callable[[PiiRule], str]] = {
    "regex_format": lambda rule: f"coalesce(2 * int({rule.well_formed}) - 1, 0)",
    "regex_embedded": lambda rule: f"-int({_rlike('m.before', r'\w[-/]?\z')} OR {_rlike('m.after', r'^[-/]?\w')})",
    "gazetteer_personal": lambda rule: f"int({rule.listed})",
    "gazetteer_impersonal": lambda rule: f"-int({_matches_gazetteer(IMPERSONAL_WORDS)})",
    "context_cue": lambda rule: f"IF({_is_preceded_by(rule.cues, 2)}, 1, {-int(rule.needs_cue)})",
    "context_technical": lambda rule: f"-int({_is_preceded_by(TECHNICAL_WORDS, 1)})",
}
