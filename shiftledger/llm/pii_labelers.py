"""PII detector definitions and the labeling functions that vote on their candidates.

Patterns use Java regex syntax. Their lookbehinds and possessive quantifiers do not change what
matches; they keep matching linear and avoid stack overflows on very long runs of letters or digits.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.llm.expressions import let_bind

CONTEXT_CHARS = 32

Test = Callable[[Column], Column]

# Gazetteers: common given and family names, and capitalised words that are not personal names.
_GIVEN_NAMES = (
    "Ahmed Alice Ana Andrew Anna Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily "
    "Emma Fatima Hans James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus "
    "Laura Linda Lucas Luis Maria Marie Mary María Michael Mohammed Olivia Patricia Paul Peter "
    "Pierre Priya Richard Robert Sarah Sophie Susan Thomas Ursula William"
)
_FAMILY_NAMES = (
    "Anderson Bernard Brown Chen Davis Dubois Dupont Fernández Fischer Garcia García González "
    "Johnson Jones Khan Kim Kumar López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel "
    "Rodríguez Schmidt Schneider Singh Smith Taylor Wang Weber Williams Wilson Zhang"
)
_NAME_STOPWORDS = (
    "And Avenue Bank City Company Customer Das Der Die El For Inc La Le Les License Los Ltd "
    "Manager New Of Road Saint San School Street Team The This United University"
)

# Titles, self-introductions and sign-offs that precede a person's name.
_TITLES = "Dear Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Señor Señora"
_INTRODUCTION_PHRASES = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "regards,",
    "sincerely,",
)


def _regex_alternation(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}+\z")


def _is_valid_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        terms = F.transform(
            reversed_digits,
            lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return let_bind(_extract_digits(value), passes_luhn)


def _is_valid_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_valid_iban(value: Column) -> Column:
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(F.split(rotated, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return remainder == 1


@dataclass(frozen=True)
class Detector:
    """A candidate pattern for one ``kind`` of PII, with the rules used by the labelers."""

    kind: str
    pattern: str
    # Cheap prefilter regex. Texts that do not match it contain no candidates.
    needs: str = "[0-9]"
    # Checksum or range validation. If ``certain`` is set, candidates that pass are always reported.
    valid: Test | None = None
    certain: bool = False
    # Regexes or predicates on the candidate: its typical format, a positive gazetteer match and a
    # negative gazetteer match.
    usual: str | Test | None = None
    listed: str | Test | None = None
    harmless: str | Test | None = None
    # Space-separated keywords that suggest this kind when found shortly before a candidate.
    cues: str = ""
    # Regex for a phrase that identifies this kind when it immediately precedes a candidate.
    introduction: str | None = None


def build_name_detector(
    given_names: Collection[str] = tuple(_GIVEN_NAMES.split()),
    family_names: Collection[str] = tuple(_FAMILY_NAMES.split()),
    stopwords: Collection[str] = tuple(_NAME_STOPWORDS.split()),
) -> Detector:
    """Build a detector for full names. Gazetteers use hash lookups, so they can be large."""

    def word_in(names: Collection[str], position: int) -> Test:
        return lambda value: F.substring_index(value, " ", position).isin(*names)

    return Detector(
        "name",
        r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++(?= \p{Lu})"
        rf"(?<!{_regex_alternation(_TITLES)}|Contact|Call) \p{{Lu}}\p{{Ll}}++",
        needs=" ",
        usual=word_in(family_names, -1),
        listed=word_in(given_names, 1),
        harmless=lambda value: word_in(stopwords, 1)(value)
        | word_in(stopwords, -1)(value),
        cues=f"{_TITLES} name signed regards sincerely heiße appelle llamo",
        introduction=rf"(?:{_regex_alternation(_TITLES)}\.?|(?iu:{'|'.join(_INTRODUCTION_PHRASES)}))\s+",
    )


_EMAIL_CUES = "e-?mail mail contact write reach courriel correo"
_PHONE_CUES = "tel telephone phone call mobile cell fax telefon téléphone teléfono"
_EMAIL_DOMAIN_PATTERN = (
    r"(?i)\b(?:gmail|hotmail|outlook|yahoo|com|org|net|edu|de|fr|es|uk)\b"
)
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

DETECTORS = {
    "email": Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        certain=True,
        usual=r"\.[A-Za-z]{2,}\z",
        listed=_EMAIL_DOMAIN_PATTERN,
        cues=_EMAIL_CUES,
    ),
    "ip": Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        valid=_is_valid_ip,
        certain=True,
        harmless=r"^(?:0|127|255)\.",
        cues="ip address host server client login",
    ),
    "card": Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        valid=_is_valid_card,
        certain=True,
        usual=r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}\z",
        listed=r"^(?:4|5[1-5]|3[47]|6011)",
        cues="card visa mastercard amex credit karte kreditkarte carte tarjeta",
    ),
    "phone": Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        valid=_is_valid_phone,
        certain=True,
        usual=r"^\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,4}\)?){2,5}\z",
        listed=r"^\+(?:1|3[1349]|4[134679]|5[25]|61|8[16]|91)",
        cues=_PHONE_CUES,
    ),
    "spelled_email": Detector(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        needs=r"[\[(]at[\])]",
        usual=r"\W[A-Za-z]{2,6}\z",
        listed=_EMAIL_DOMAIN_PATTERN,
        cues=_EMAIL_CUES,
    ),
    "national_phone": Detector(
        "phone",
        r"(?=[(0-9])(?<![0-9+])(?<!\+[0-9]{1,3}[ .-])"
        r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[0-9]{1,4}(?:[ /.-][0-9]{2,4}){2,4})(?![0-9])",
        valid=_is_valid_phone,
        usual=r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}\z",
        harmless=r"^\(?8(?:00|88|77|66)",
        cues=_PHONE_CUES,
    ),
    "social_security": Detector(
        "national_id",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        valid=lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000"),
        cues="ssn social security taxpayer",
    ),
    "iban": Detector(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?",
        valid=_is_valid_iban,
        listed=r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
        cues="iban account bank konto compte cuenta",
    ),
    "credential": Detector(
        "credential",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        usual=r"^(?:[0-9a-fA-F]{32,64}|[A-Za-z]{2,4}[_-][\w-]{20,}|[A-Z0-9]{20})\z",
        listed=r"^(?:AKIA|AIza|gh[pos]_|sk[_-]|xox[bp]-)",
        cues="token key secret password passwd bearer apikey",
    ),
    "name": build_name_detector(),
}

# Keywords that suggest the following number or code is a non-personal identifier.
_NEGATIVE_CUES = (
    "version release build order invoice isbn serial sku commit checksum sha md5"
)

LABELERS = ("layout", "check", "filler", "gazetteer", "cue", "boundary", "introduction")


def compute_labeler_votes(
    detectors: Sequence[Detector],
    detector_index: Column,
    value: Column,
    before: Column,
    after: Column,
) -> Column:
    """Return one vote per entry in ``LABELERS``: 1 for positive, -1 for negative, 0 to abstain.

    ``detector_index`` is the position in ``detectors`` of the detector that found the candidate.
    """

    def apply_rule(field: str, evaluate: Callable[..., Column]) -> Column:
        rules = [getattr(detector, field) for detector in detectors]
        branches = (
            F.when(condition, evaluate(rule))
            for condition, rule in zip(is_detector, rules)
            if rule
        )
        return F.coalesce(*branches, F.lit(None))

    def matches(rule: str | Test) -> Column:
        return value.rlike(rule) if isinstance(rule, str) else rule(value)

    def has_introduction(pattern: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}}){pattern}\z")

    def has_cue(cues: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}(?!\p{{L}})")

    def vote(positive: Column, negative: Column) -> Column:
        return F.when(negative, -1).when(positive, 1).otherwise(0)

    is_detector = [detector_index == i for i in range(len(detectors))]
    never = F.lit(False)
    is_partial_token = before.rlike(r"(?:[\p{L}\p{N}]|[0-9][ .-])\z") | after.rlike(
        r"^[.-]?[0-9]|^\p{L}"
    )
    is_known_non_pii = apply_rule("harmless", matches)
    return F.array(
        vote(apply_rule("usual", matches), never),
        F.coalesce(2 * apply_rule("valid", matches).cast("int") - 1, F.lit(0)),
        vote(never, value.rlike(r"^\W?(\w)(?:\W*+\1)++\z|^(\S++) \2\z")),
        vote(apply_rule("listed", matches), is_known_non_pii),
        vote(apply_rule("cues", has_cue), has_cue(_NEGATIVE_CUES)),
        vote(never, is_partial_token),
        vote(
            apply_rule("introduction", has_introduction)
            & ~is_known_non_pii.eqNullSafe(True),
            never,
        ),
    )


CONTEXT_FEATURES = ("after_colon", "quoted", "starts_line", "ends_clause")


def extract_context_features(before: Column, after: Column) -> Column:
    """Return a candidate's ``CONTEXT_FEATURES`` as 0/1 flags, used only by the span classifier."""
    return F.array(
        before.rlike(r"""[:=]\s*["']?\z"""),
        before.rlike(r"""["'<(]\z"""),
        before.rlike(r"(?:^|\n)\z"),
        after.rlike(r"^(?:[.,;\n]|\z)"),
    ).cast("array<int>")
