"""Annotated training data for the default PII tagger. All people, addresses and credentials are synthetic."""

import random
import re
from collections.abc import Iterator
from string import ascii_letters, ascii_uppercase, digits, punctuation

from footfall.llm.pii_patterns import Span

# Common given names in English, German, French and Spanish texts that are not also ordinary words.
GIVEN_NAMES = """
    Adam Ahmed Alejandro Alexander Ali Alice Amanda Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antonio
    Barbara Benjamin Bob Brian Camille Carlos Carmen Carol Catherine Charles Charlotte Chloe Christopher Claire
    Claudia Daniel David Diego Edward Elena Elizabeth Emily Emma Eric Fatima Felix Francisco François George Hannah
    Hans Helen Henry Isabel Isabelle Ivan Jacques James Jane Javier Jean Jennifer Jessica Johannes John Jorge José
    Joseph Juan Julia Julien Jürgen Karen Karl Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Margaret
    Maria Marie Martin Mary Matthew Michael Michel Miguel Mohammed Monika Nancy Nathalie Nicolas Nicole Oliver Olivia
    Omar Pablo Patricia Paul Pedro Peter Philippe Pierre Priya Rachel Richard Robert Sabine Samuel Sandra Sarah
    Sofia Sophie Stefan Stephen Steven Susan Thomas Ursula Wei William Wolfgang Yuki
""".split()

_STREET_SUFFIXES = (
    "Street St Road Rd Avenue Ave Lane Drive Boulevard Court Place Terrace Way".split()
)
_FILLER_WORDS = """
    the of and to a in is that it was for on with as at by from this be are or an not but we they he she said name
    key address number der die das und ist nicht mit von zu den le la les de des et un une est pour el los que en es por
""".split()
_SYLLABLES = [
    start + vowel + end
    for start in "bdfghklmnprstvz"
    for vowel in "aeiou"
    for end in ("", "n", "r", "s")
]

# Sentences with a context cue that identifies a value as PII. "~" is a placeholder for filler words.
_CUE_TEMPLATES = """
    ~ Mr. {surname} ~ | ~ Mr {surname} ~ | ~ Mrs. {surname} ~ | ~ Mrs {name} ~ | ~ Ms. {name} ~ | ~ Ms {surname} ~
    ~ Dr. {name} ~ | ~ Dr. {surname} ~ | ~ Dr {surname} ~ | ~ Prof. {name} ~ | ~ Professor {surname} ~ | ~ Mr. {name} ~
    ~ Herr {surname} ~ | ~ Frau {name} ~ | ~ Monsieur {surname} ~ | ~ Madame {name} ~ | ~ Señor {name} ~
    ~ Señora {surname} ~ | My name is {name} ~ | ~ my name is {given} | ~ her name is {name} | ~ his name is {name} ~
    Mein Name ist {name} | Ich heiße {name} | Je m'appelle {name} | Me llamo {name} | Mi nombre es {name}
    Dear {name},\\n~ | Dear {given}, ~ | Kind regards,\\n{name}\\n~ | Sincerely, {name} | ~ signed by {name} ~
    Name: {name}\\n~ | Author: {name}\\n~ | Patient: {name}, ~ | ~ written by {name} ~ | ~ please contact {name} ~
    Contact {name} at {email} ~ | ~ {known} ~ | {known} ~ | ~ and {known} said ~ | ~ {known} ({phone}) ~
    From: {name} <{email}> | ~ lives at {street} ~ | Address: {street}, {place} | ~ send it to {street} ~ | ~ {street} ~
    ~ wohnt in der {strasse} ~ | Adresse: {strasse}, {place} | ~ token = "{secret}" ~ | ~ api_key = "{secret}" ~
    ~ secret: {secret} ~ | ~ API key is {secret} | Authorization: Bearer {secret} | ~ access_token={secret} ~
    ~ {vendor_key} ~ | ~ key {vendor_key} | ~ password = "{password}" ~ | Password: {password}\\n~
    ~ password is {password} ~ | Passwort: {password}\\n~ | ~ passport number {identifier} ~ | SSN: {national}
    ~ social security number is {national} | ~ account number {identifier} ~ | IBAN: {iban} | ~ IBAN {iban} ~
    Customer ID: {identifier}\\n~ | {known} wrote ~ | {known}, ~ | ~ {known} | ~ with {known}, ~ | {known}'s ~
"""
# Sentences that repeat a value without a context cue.
_MENTION_TEMPLATES = (
    "{0} ~ | ~ {0} ~ | ~ {0} ~ | ~ {0} | ~ {0}'s ~ | ~, {0}, ~ | {Word} {0} ~"
)
# Negative examples: capitalized words and numbers that are not PII.
_NEGATIVE_TEMPLATES = """
    ~ | ~ | ~, ~ | ~ | {Word} | {Word}, ~ | {Word} {Word} {Word}\\n~ | ~ {Word} {Word} ~ | ~ {WORD} {Word} {Word} ~
    {WORD} {WORD} {WORD} | {WORD}!! {WORD}!! {Word} / {Word} | ~ in {year} ~ | ~ {number} ~ | ~ version {digit}.{digit}
    ~ {number} {Word} ~ | ~ {long_number} ~ | {long_number} {Word} ~ | ~ commit {hash} ~ | ~ {hash} | ~ "{Word}" ~
    {Word}: {Word} ~ | ~ title = "{Word}" ~ | {Word} {email} ~ | ~ {phone} {Word} ~ | ~ {email} {Word} ~
    ~ order {code} ~ | ~ by {Word} ~ | ~ is {Word} ~ | ~ at {Word} {Word} | {first} ~ | ~ {word} {Word} {word} ~
    ~ {mark} {long_number} {mark} ~ | ~{mark} {Word}{mark} ~ | ~ ({number}) {number}-{number} ~ | St ~
    ~ {mark} {number} ~ | {WORD} ~ | ~ {WORD} ~ | {acronym} ~ | {acronym} | ~ {acronym} ~
"""
# Hard negatives: cue words that are not followed by PII.
_HARD_NEGATIVE_TEMPLATES = """
    ~ password is {state} ~ | ~ name is {state} ~ | ~ key is {state} | ~ please contact {someone} ~ | Dear {role}, ~
    ~ written by {someone} ~ | ~ signed by {someone} | Contact {someone} at {email} | ~ the professor {verb} ~
    {first} {verb} ~ | ~ send it to {someone} | ~ title = "{word}" ~ | {word}: {word} ~ | ~ by ~ | ~ is ~ | ~ "{word}" ~
    ~ the {way} ~ | ~ {way} ~ | ~ {way} | ~ {way}, ~ | ~ {number} ~ | ~ {verb} {someone} ~ | ~ {state} ~
"""
_NON_PII_VALUES = {
    "state": "required,wrong,not valid,too long,missing,incorrect,stored,empty,the same,a word,in use,used,set,on it",
    "someone": "us,me,them,him,her,the author,a friend,our team,your bank,support,an expert,all members,this office",
    "role": "customer,all,friends,colleagues,reader,sir,madam,team",
    "verb": "said,was,is,has,had,and,went,wrote,will,can,asked,told,came,says,thinks,did,would,left",
    "way": ",".join(_STREET_SUFFIXES).lower(),
}
COMMON_WORDS = [
    *_FILLER_WORDS,
    *_STREET_SUFFIXES,
    *re.split("[ ,]", ",".join(_NON_PII_VALUES.values())),
]
# Caseless scripts, as (sample letters, word separator, common leading names, cue templates).
_SCRIPTS = (
    (
        "的一是在不了有和人这中大为上个国我以要他时来用们生到作地于出就分对成会可主发年动同工也能下过子说产种面而方后多定行学法所",
        "",
        "王 李 张 刘 陈 杨 黄 赵 周 吴 徐 孙 朱 胡 郭 林",
        "~，我叫{name} | 我叫{name}，~ | 我的名字是{name} | 姓名：{name}\n~ | ~，{name}先生~ | {name}女士~ | ~请联系{name}",
    ),
    (
        "가나다라마바사아자차하고노도로모보소오조구누두루무부수우주기니디리미비시지은는을를에서의한민영준현진",
        " ",
        "김 이 박 최 정 강 윤 장",
        "제 이름은 {name} 입니다 | 이름: {name}\n~ | 성명: {name}, ~ | ~ {name} 씨 ~ | ~ {name} 님 ~ | 담당자: {name}",
    ),
    (
        "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
        " ",
        "محمد أحمد علي فاطمة عمر ليلى يوسف مريم",
        "اسمي {name} | ~ اسمي {name}، ~ | الاسم: {name}\n~ | ~ السيد {name} ~ | ~ السيدة {name} ~ | ~ الدكتور {name} ~",
    ),
)
_KIND_BY_FIELD = {
    **dict.fromkeys(("name", "known", "given", "surname", "SURNAME"), "name"),
    **dict.fromkeys(("street", "strasse"), "address"),
    **dict.fromkeys(("secret", "vendor_key", "password"), "secret"),
    **dict.fromkeys(("identifier", "national", "iban"), "identifier"),
}


def generate_training_examples() -> list[tuple[str, list[Span]]]:
    """Return a shuffled mix of normally cased, lowercase and caseless-script examples.

    The latter two omit mentions without a cue, since those provide no training signal.
    """
    examples = made_up_examples() + made_up_examples(
        seed=100, lower_case=True, cued_only=True
    )
    examples += caseless_examples(600, seed=100, cued_only=True)
    random.Random(0).shuffle(examples)
    return examples


def made_up_examples(
    count: int = 1600, seed: int = 0, lower_case: bool = False, cued_only: bool = False
) -> list[tuple[str, list[Span]]]:
    """Generate synthetic texts with their PII spans.

    Each value appears with a cue and, unless ``cued_only`` is set, may also appear earlier or later without one.
    With ``lower_case``, some or all sentences of a text are lowercased, and passwords have no trailing digits.
    """
    rng = random.Random(seed)
    cues, mentions, negatives, hard_negatives = map(
        _split_templates,
        (
            _CUE_TEMPLATES,
            _MENTION_TEMPLATES,
            _NEGATIVE_TEMPLATES,
            _HARD_NEGATIVE_TEMPLATES,
        ),
    )
    examples = []
    for _ in range(count):
        templates = rng.sample(cues, rng.choice((0, 1, 2, 2, 3)))
        repeatable_fields = (
            () if cued_only else _iter_repeatable_fields(" ".join(templates))
        )
        for field in [
            *repeatable_fields,
            "place",
            "PLACE" if rng.random() < 0.2 else "product",
        ]:
            n_mentions = rng.choice(
                (0, 0, 0, 1) if field.isupper() else (0, 0, 0, 0, 1, 1, 2, 3, 12)
            )
            templates += [
                rng.choice(mentions).replace("0", field) for _ in range(n_mentions)
            ]
        templates += rng.sample(negatives, 5)
        if rng.random() < 0.05:
            templates.append(" ".join(["{product}"] * rng.randint(2, 9)))
        if lower_case:
            templates += rng.sample(hard_negatives, 2)
        rng.shuffle(templates)
        examples.append(
            _render_example(templates, rng, rng.choice((0.4, 1)) if lower_case else 0)
        )
    return examples


def caseless_examples(
    count: int, seed: int = 0, cued_only: bool = False
) -> list[tuple[str, list[Span]]]:
    """Generate Chinese, Korean and Arabic texts of random words, with their name spans."""
    rng = random.Random(seed)
    return [_render_caseless_example(rng, cued_only) for _ in range(count)]


def _split_templates(table: str) -> list[str]:
    return re.split(r"\s*[|\n]\s*", table.strip())


def _iter_repeatable_fields(cues: str) -> Iterator[str]:
    for field in re.findall(r"{(\w+)}", cues):
        if field in ("name", "known", "surname"):
            yield from (field, "surname", "SURNAME")
        elif field in _KIND_BY_FIELD and _KIND_BY_FIELD[field] != "address":
            yield field


def _generate_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 2, 3, 3, 4, 6, 8)))
    )


def _generate_field_values(rng: random.Random) -> dict[str, str]:
    """Generate the template field values for one example."""

    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def generate_proper_noun() -> str:
        """Generate a person or place name. The extra first letter avoids collisions with ordinary words."""
        return generate_string(ascii_uppercase, 1, 1) + "".join(
            rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3, 4)))
        )

    known_given_name, other_given_name = rng.sample(GIVEN_NAMES, 2)
    given_name = rng.choice((known_given_name, generate_proper_noun()))
    surname = generate_proper_noun()
    place = generate_proper_noun()
    alphanumeric = ascii_letters + digits
    prefixed_key = rng.choice(("ghp_", "sk_live_", "xoxb-", "AIza")) + generate_string(
        alphanumeric, 24, 36
    )
    return {
        "given": given_name,
        "surname": surname,
        "SURNAME": surname.upper(),
        "name": f"{given_name} {surname}",
        "known": f"{known_given_name} {surname}",
        "street": f"{rng.randint(1, 2000)} {generate_proper_noun()} {rng.choice(_STREET_SUFFIXES)}",
        "strasse": f"{generate_proper_noun()}{rng.choice(('straße', 'strasse'))} {rng.randint(1, 200)}",
        "secret": generate_string(
            rng.choice((alphanumeric, "0123456789abcdef", "0123456789ABCDEF")), 20, 48
        ),
        "vendor_key": rng.choice(
            (prefixed_key, "AKIA" + generate_string(ascii_uppercase + digits, 16, 16))
        ),
        "password": rng.choice(
            (
                _generate_word(rng),
                generate_proper_noun(),
                generate_string(alphanumeric, 6, 10),
            )
        )
        + generate_string(digits, 1, 4),
        "identifier": generate_string(ascii_uppercase, 0, 2)
        + generate_string(digits, 7, 10),
        "national": "-".join(generate_string(digits, size, size) for size in (3, 2, 4)),
        "iban": generate_string(ascii_uppercase, 2, 2)
        + generate_string(digits, 20, 24),
        "place": place,
        "PLACE": place.upper(),
        "product": _generate_word(rng).title(),
        "first": other_given_name,
        "email": f"{_generate_word(rng)}@example.org",
        "phone": f"+1 {generate_string(digits, 3, 3)} 555 01{generate_string(digits, 2, 2)}",
        "year": str(rng.randint(1800, 2040)),
        "mark": generate_string(punctuation, 1, 1) * rng.choice((1, 3)),
        "acronym": generate_string(ascii_uppercase, 2, 5),
        "digit": generate_string(digits, 1, 1),
        "number": generate_string(digits, 1, 5),
        "long_number": generate_string(digits, 6, 22),
        "hash": generate_string("0123456789abcdef", 7, 40),
        "code": generate_string(ascii_uppercase, 1, 3) + generate_string(digits, 2, 8),
    }


def _render_example(
    templates: list[str], rng: random.Random, lowercase_prob: float
) -> tuple[str, list[Span]]:
    values = _generate_field_values(rng)
    case_transforms = {"word": str.lower, "Word": str.title, "WORD": str.upper}
    text, spans = "", []
    if lowercase_prob:
        values |= {
            field: rng.choice(words.split(","))
            for field, words in _NON_PII_VALUES.items()
        }
        values["password"] = values["password"].rstrip(digits) + rng.choice(_SYLLABLES)
    for template in templates:
        is_lowercase = lowercase_prob and rng.random() < lowercase_prob
        for position, part in enumerate(filter(None, re.split(r"(~|{\w+})", template))):
            field = part[1:-1] if part.startswith("{") else None
            if part == "~":
                n_words = rng.randint(1, 4)
                words = [
                    rng.choice((_generate_word(rng), rng.choice(_FILLER_WORDS)))
                    for _ in range(n_words)
                ]
                part = (
                    " ".join(words)
                    if position and not text.endswith("\n")
                    else " ".join(words).capitalize()
                )
            elif field:
                part = (
                    case_transforms[field](_generate_word(rng))
                    if field in case_transforms
                    else values[field]
                )
            if field in _KIND_BY_FIELD:
                spans.append(
                    Span(_KIND_BY_FIELD[field], len(text), len(text) + len(part))
                )
            text += (part.lower() if is_lowercase else part).replace("\\n", "\n")
        text += rng.choice((". ", ". ", ". ", ".\n"))
    return text, spans


def _render_caseless_example(
    rng: random.Random, cued_only: bool
) -> tuple[str, list[Span]]:
    letters, separator, leading_names, cues = rng.choice(_SCRIPTS)

    def generate_script_word(
        min_length: int, max_length: int, rare_char_prob: float
    ) -> str:
        common_chars = rng.choices(letters, k=rng.randint(min_length, max_length))
        rare_chars = (
            chr(rng.randint(ord(min(letters)), ord(max(letters)))) for _ in common_chars
        )
        return "".join(
            rare if rng.random() < rare_char_prob else common
            for common, rare in zip(common_chars, rare_chars)
        )

    leading_name = rng.choice(leading_names.split())
    if rng.random() < 0.3:
        leading_name = generate_script_word(len(leading_name), len(leading_name), 1)
    name = (
        leading_name + generate_script_word(1, 2, 0.8)
        if len(leading_name) == 1
        else f"{leading_name} {generate_script_word(3, 7, 0)}"
    )
    cue = rng.choice(
        [
            *cues.split(" | "),
            "My name is {name}",
            "Name: {name}\n~",
            "Dr. {name}, ~",
            "Dear {name}, ~",
        ]
    )
    templates = rng.choices(("~", "~, ~", "~: ~", "~ ~ ~"), k=4)
    if rng.random() < 0.8:
        n_mentions = 0 if cued_only else rng.choice((0, 0, 0, 1, 2))
        templates += [
            cue,
            *rng.choices(("{name} ~", "~ {name} ~", "~ {name}"), k=n_mentions),
        ]
    rng.shuffle(templates)
    text, spans = "", []
    for template in templates:
        for part in re.split(
            r"(~|{name})",
            template if template == cue else template.replace(" ", separator),
        ):
            if part == "~":
                part = separator.join(
                    generate_script_word(1, 5, 0.3) for _ in range(rng.randint(1, 3))
                )
            elif part == "{name}":
                part = name
                spans.append(Span("name", len(text), len(text) + len(name)))
            text += part
        text += rng.choice(
            (". ", ".\n", "\n") if separator else ("。", "。", ". ", "\n")
        )
    return text, spans
