"""PII detection rules: strict formats, candidate patterns, and the labeling functions that vote on candidates.

Every pattern is possessive or bounded and starts only at a boundary, so matching is linear in the text length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.llm.expressions import is_in_set, let

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Joseph Thomas Charles Daniel Paul Peter Bob
    Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emma Alice Jane Anna
    Hans Klaus Jürgen Stefan Andreas Ursula Monika Petra Sabine
    Jean Pierre Michel Philippe Jacques Marie Nathalie Isabelle Sophie
    José Juan Antonio Manuel Carlos Luis María Maria Carmen Laura
""".split()
SURNAMES = """
    Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson Doe
    Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker
    Martin Bernard Dubois Durand Leroy Moreau Dupont
    García Garcia Rodríguez González Fernández López Martínez Sánchez Pérez
""".split()
# Words indicating that a capitalised phrase names an organisation, place or other non-person entity.
INSTITUTION_WORDS = """
    Airport Award Bank Bridge Center Church City College Company Corporation County Foundation Hospital Hotel Inc
    Institute Library License Ltd Museum Park Prize School Station University
""".split()
# Personal email providers.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud naver outlook proton yahoo".split()

# Context keywords that typically precede PII, and those that precede a non-personal number or name.
PERSONAL_CUES = """
    account address birth birthday born call card contact dear dob e-mail email fax iban key mobile name passport
    passwd password phone pwd regards secret signed ssn tel telephone token
""".split()
NON_PERSONAL_CUES = """
    build chapter checksum commit doi invoice isbn issn md5 model order page release section sha1 sha256 sku version
""".split()

_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra)\.? "
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)(?=[\w-]{16})"


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def is_card(text: Column) -> Column:
    """Check whether the text has 14 to 19 digits that pass the Luhn check."""

    def is_valid_number(digits: Column) -> Column:
        def luhn_value(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 0, digit)
                .otherwise(F.translate(digit, "123456789", "246813579"))
                .cast("int")
            )

        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(text), is_valid_number)


def is_ip(text: Column) -> Column:
    return text.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$")


class PiiFormat(NamedTuple):
    """A PII regex, a ``filler`` regex for skippable text where no match can start, and a validator for matches."""

    pattern: str
    filler: str
    is_valid: Callable[[Column], Column]


# Valid matches of these formats count as PII without voting. Each kind is searched independently.
STRICT_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"\s[^@]*\s",
        lambda _: F.lit(True),
    ),
    "ip": PiiFormat(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[^0-9]+", is_ip),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", "[^0-9]+", is_card),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[^+]+",
        lambda text: F.length(_extract_digits(text)).between(10, 15),
    ),
}
# A text must contain one of these characters to match any strict format.
STRICT_PREFILTER_PATTERN = "[0-9@]"

# Patterns for the candidates that labelers vote on. If several match at the same position, the first takes precedence.
CANDIDATE_PATTERNS_BY_KIND = {
    "card": r"\d{4}(?:[ -]?\d{4}){3}(?!\w)",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "id_number": r"(?:\d{3}-\d\d-\d{4}|[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?)(?!\w)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}(?!\w)",
    "date": r"(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\w)",
    "address": rf"\d{{1,5}}(?: {_CAPITALISED}){{1,3}} (?:Street|Avenue|Road|Lane|Drive|Boulevard)\b",
    "email": (
        rf"[\w.%+-]{{1,64}}+(?:@| ?[\[(]at[\])] ?| at (?=[\w-]{{1,63}}+{_SPELLED_DOT}))"
        rf"[\w-]{{1,63}}+(?:(?:\.|{_SPELLED_DOT})[\w-]{{1,63}}+){{1,8}}"
    ),
    "credential": rf"(?:{_KEY_PREFIX}|(?=[A-Za-z_-]{{0,64}}+\d)(?=[\d_-]{{0,64}}+[A-Za-z]))[\w-]{{8,}}+",
    "number": r"\d(?:[.,/-]?\d){3,}+",
    "name": (
        rf"(?:{_TITLE}{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}"
        rf"|(?!(?:Call|Contact|Dear|From|Hello|Hi|The|To) ){_CAPITALISED}(?: (?!{_TITLE}){_CAPITALISED}){{1,2}})"
    ),
}
CANDIDATE_PATTERN = rf"(?<![\p{{L}}\p{{N}}_])(?=[\p{{L}}\d+(])(?:{'|'.join(CANDIDATE_PATTERNS_BY_KIND.values())})"

# Whole words with no uppercase letter, digit or symbol required by a candidate pattern, and not followed by "[at]".
_PLAIN_WORDS = r"\s[^\p{Lu}\d@\[(_-]*\s(?![\[(])"
# A single word that is too short to be a credential and does not start an email address, code or multi-word name.
_LONE_WORD = r"\p{L}{1,19}+(?![\p{L}\w%+@\[(-]|\.\S|\.? [\p{Lu}\[(])"
# No candidate starts in this prose, unless the text has a spelled-out dot. New patterns must preserve this invariant.
PROSE_PATTERN = f"{_PLAIN_WORDS}|{_LONE_WORD}"


def has_spelled_out_dot(text: Column) -> Column:
    """Check whether the text may contain an obfuscated email address, such as ``ann at example dot org``."""
    return text.contains("dot") & text.rlike(_SPELLED_DOT)


def classify_candidate(text: Column) -> Column:
    """Return the kind of the first pattern that fully matches the candidate, defaulting to ``number``."""
    return F.coalesce(
        *(
            F.when(text.rlike(f"^{regex}$"), kind)
            for kind, regex in CANDIDATE_PATTERNS_BY_KIND.items()
        ),
        F.lit("number"),
    )


class Labeler(NamedTuple):
    """A labeling function that votes PII (1) or non-PII (-1) when ``fires`` is true, and abstains otherwise."""

    vote: int
    fires: Callable[[Column], Column]


def _has_distinctive_format(candidate: Column) -> Column:
    kind, text = candidate["kind"], candidate["text"]
    is_valid = F.when(kind == "card", is_card(text)).when(kind == "ip", is_ip(text))
    return is_valid.otherwise(kind.isin("email", "phone", "id_number", "address"))


def _fails_validation(candidate: Column) -> Column:
    return candidate["kind"].isin("card", "ip") & ~_has_distinctive_format(candidate)


def _has_word(words: list[str], kind: str) -> Callable[[Column], Column]:
    def predicate(candidate: Column) -> Column:
        candidate_words = F.split(candidate["text"], r"\P{L}+")
        return (candidate["kind"] == kind) & F.exists(
            candidate_words, lambda word: is_in_set(word, words)
        )

    return predicate


def _is_person_name(names: list[str]) -> Callable[[Column], Column]:
    return lambda candidate: _has_word(names, "name")(candidate) & ~_has_word(
        INSTITUTION_WORDS, "name"
    )(candidate)


def _follows_cue(cues: list[str]) -> Callable[[Column], Column]:
    separator = r"\W{0,4}(?:(?:at|is|me|no|number|on|us)\W{1,4}){0,2}"
    return lambda candidate: candidate["before"].rlike(
        rf"(?i)(?<!\p{{L}})(?:{'|'.join(cues)}){separator}\z"
    )


LABELERS = {
    # Regular expressions and checksums.
    "telling_format": Labeler(1, _has_distinctive_format),
    "failed_check": Labeler(-1, _fails_validation),
    "title": Labeler(1, lambda candidate: candidate["text"].rlike(f"^{_TITLE}")),
    "key_prefix": Labeler(
        1, lambda candidate: candidate["text"].rlike(f"^{_KEY_PREFIX}")
    ),
    # Gazetteers.
    "given_name": Labeler(1, _is_person_name(GIVEN_NAMES)),
    "surname": Labeler(1, _is_person_name(SURNAMES)),
    "mail_provider": Labeler(1, _has_word(MAIL_PROVIDERS, "email")),
    "institution": Labeler(-1, _has_word(INSTITUTION_WORDS, "name")),
    # Context.
    "personal_cue": Labeler(1, _follows_cue(PERSONAL_CUES)),
    "harmless_cue": Labeler(-1, _follows_cue(NON_PERSONAL_CUES)),
}
