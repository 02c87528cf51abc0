"""Replacement of personal data by surrogates of the same kind."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.tables import plain_texts, stored

# Titles that tell the gender of the person named after them.
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Doctora", "Dra", "госпожа")
NEUTRAL_TITLES = ("Mx", "Dr", "Prof", "Doctor", "Professor", "Doktor", "Docteur", "Professeur", "Profesor", "доктор", "профессор")
# Words that a name, given name first, follows.
CUES = ("[Mm]y name is", "[Mm]ein Name ist", "[Ii]ch heiße", "[Jj]e m['’]appelle", "[Mm]on nom est", "[Mm]e llamo",
        "[Mm]i nombre es", "[Мм]еня зовут", "Dear", "Lieber?", "Ch(?:er|ère)", "Querid[oa]", "Дорог(?:ой|ая)",
        "[Rr]egards,", "[Ss]incerely,", "Grüßen,?", "[Cc]ordialement,", "[Ss]aludos,")
NOT_NAMES = ("Sir", "Sirs", "Madam", "All", "Team", "Customer", "Customers", "Colleague", "Colleagues", "Friend", "Friends",
             "Editor", "Reader", "Readers", "The", "Your", "Kollegen", "Kolleginnen", "Kunden", "Freunde", "Leser", "Gäste",
             "Client", "Clients", "Amis", "Cliente", "Clientes", "Amigos")
# Given names that tell a person, and the gender, when a capitalised word follows.
GIVEN_NAMES = {
    "male": "Alexander Andreas Andrew Antoine Antonio Carlos Charles Christopher David Diego Dmitri Edward François Fernando "
            "Friedrich George Hans Heinrich Henry Jacques James Javier Jean John Johann José Joseph Juan Jürgen Klaus Louis Luis "
            "Manuel Matthew Michael Michel Miguel Pablo Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas William "
            "Wolfgang Ahmed Ali Amir Arjun Chinedu Emre Giovanni Haruto Hassan Hiroshi Ibrahim Kenji Kofi Kwame Lars Mehmet "
            "Mohammed Muhammad Mustafa Nikhil Omar Piotr Rahul Raj Sanjay Takashi Tomasz Vijay Yusuf "
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    "female": "Alice Amanda Andrea Angela Anna Anne Barbara Brigitte Camille Carmen Caroline Catherine Charlotte Christine Claudia "
              "Elizabeth Emily Emma Françoise Hannah Helen Ingrid Isabel Jennifer Jessica Julia Karen Katharina Laura Lucía "
              "Margaret Maria María Marie Mary Monika Nathalie Patricia Petra Pilar Rachel Sabine Sarah Sophie Susan Teresa "
              "Ursula Aisha Akiko Amina Ananya Ayşe Chiara Deepa Fatima Fatma Giulia Haruka Kavita Khadija Layla Leila Lakshmi "
              "Mariam Mei Ngozi Noor Priya Sakura Sunita Yasmin Yuki Yuko Zainab Zeynep "
              "Анна Екатерина Елена Мария Наталья Ольга Татьяна",
}
# What a sentence says of a person right after the full name.
PERSON_VERBS = ("lives? (?:at|in|on|near)", "lived (?:at|in|on|near)", "was born", "is married to", "wohnt (?:in|am|an)", "wurde geboren",
                "habite", "est née?", "vive en", "nació", "живёт", "живет", "родил(?:ся|ась)")
# Surrogate names by role and script: a beginning, a middle and an end give one name.
NAMES = {
    ("male", "latin"): ("Ad Bern Con Dar Em Fer Gab Hel Jul Kor Leon Mar Nik Osk Patr Rom Seb Theod Val Wil",
                        "an el en er in ol or", "dan dor ian ius lin mar rik ton"),
    ("female", "latin"): ("Al Bian Cel Dor Em Flor Gret Hel Ir Jos Kar Lor Mar Nor Ol Paul Ros Sel Tam Ver",
                          "an el en er in ol or", "a da ella etta ia ina issa lie"),
    ("given", "latin"): ("Al Bren Cam Dan El Fen Gor Hal Jan Kim Lor Mar Nor Or Quin Rob Sash Ton Val Win",
                         "an el en er in ol or", "di dy li ly ni ri ry ty"),
    ("family", "latin"): ("Ad Bal Cor Dorn Ek Fal Garn Hol Iv Jans Kell Lind Mor Nord Ort Pal Quist Riv Sand Tess Ull Vid Wern Ziegl",
                          "a e i o an el en er in or", "berg burn dal feld gaard holm land mann mark rand stedt thal vik wald wick"),
    ("male", "cyrillic"): ("Бор Вик Глеб Дан Ев Кир Лев Макс Ник Ол Пав Ром", "ан ел ен им ор", "ий ислав мир он тин"),
    ("female", "cyrillic"): ("Ал Вер Гал Дар Ев Зор Ир Кар Лид Мар Ник Пол", "ан ел ен им ор", "а ида ина ия сия"),
    ("given", "cyrillic"): ("Вал Жен Паш Саш Слав Шур", "ан ел ен им ор", "и ко ли ни ри"),
    ("family", "cyrillic"): ("Бел Волк Гром Дор Жур Зор Ков Левч Мор Нов Орл Панч Сав Тк", "ал ан ар ев ен ин ов", "енко ич ко ук юк"),
}
_CAPITAL = "A-ZÀ-ÖØ-ÞЀ-Я"
_WORD = rf"(?:[{_CAPITAL}]['’])?[{_CAPITAL}][^\W\d_]+(?:['’](?!s\b)[^\W\d_]+)*"
_INITIALS = rf"(?:[{_CAPITAL}]\. ?)*"
_PARTICLES = r"(?:(?:von|van|der|den|zu|de|la|las|los|del|di|da|du|le) )*"
_NAME = rf"{_WORD}(?:-{_WORD})*"
_TITLES = rf"(?:{'|'.join(sorted(MALE_TITLES + FEMALE_TITLES + NEUTRAL_TITLES, key=len, reverse=True))})\b\.?"
_FULL = rf"(?!{_TITLES}|(?:{'|'.join(NOT_NAMES)})\b){_INITIALS}{_PARTICLES}{_NAME}(?: {_INITIALS}{_PARTICLES}{_NAME}){{0,2}}"
_GENDERS = {name: gender for gender, names in GIVEN_NAMES.items() for name in names.split()}
_GIVEN = rf"(?:{'|'.join(_GENDERS)})"
_PERSONS = (
    rf"\b(?P<title>{_TITLES}(?: {_TITLES})*) (?P<name>{_FULL})",
    rf"\b(?:{'|'.join(CUES)})\s+(?P<introduced>{_FULL})",
    rf"\b(?=[{_CAPITAL}])(?P<person>{_GIVEN}(?:[ -]{_GIVEN})* {_INITIALS}{_PARTICLES}{_NAME})",
    rf"\b(?P<described>(?!The |Our |This |That |My |Every ){_NAME} {_INITIALS}{_PARTICLES}{_NAME})(?= (?:{'|'.join(PERSON_VERBS)})\b)",
)
# Words that name a kind of street: after the name in English, at its end or after it in German, before it in French and Spanish.
STREETS_AFTER = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Terrace|Square|Highway|Hwy"
STREETS_JOINED = "straße|strasse|str|weg|allee|platz|gasse|ufer"
STREETS_APART = "Straße|Strasse|Str|Weg|Allee|Platz|Gasse|Ufer"
STREETS_BEFORE = "rue|avenue|boulevard|place|chemin|allée|quai|impasse"
STREETS_FIRST = "Calle|Avenida|Avda|Plaza|Paseo|Carrera"
_OF = r"(?:(?:de|del|la|las|los|des|du|le|les) |d['’]|l['’])*"
_NUMBERED_STREET = (rf"(?<![\w.,/-])(?P<street>\d{{1,5}}[A-Za-z]?,? (?:(?:[NSEW]\.? )?(?!The )(?:{_WORD} ){{1,3}}(?:{STREETS_AFTER})\b"
                    rf"|(?:(?:bis|ter),? )?(?:{STREETS_BEFORE}) {_OF}{_NAME}(?: {_NAME})?))")
_NAMED_STREET = (rf"\b(?=[{_CAPITAL}])(?P<way>(?:[{_CAPITAL}][^\W\d_]{{2,}}?(?:{STREETS_JOINED})\b\.?|{_NAME} (?:{STREETS_APART})\b\.?"
                 rf"|(?:{STREETS_FIRST})\b\.? {_OF}{_NAME}(?: {_OF}{_NAME}){{0,2}},?(?: n\.?º)?) \d{{1,4}}[a-z]?)(?![\w.,:/-]\d|\w)")
_STREET_WORDS = re.compile(rf"(?:{STREETS_AFTER}|{STREETS_APART}|{STREETS_FIRST})\Z")
# Further digits of a phone number; an IP address after a space is not part of it.
_GROUPS = r"(?:(?: ?\(\d{1,5}\) ?|[./-]| (?!(?:\d{1,3}\.){3}\d))\d{1,8})*(?!\w)"
_DATE = re.compile(r"\d\d([./-])\d\d\1(?:\d\d){1,2}(?![./-]?\d)")
_FOUND = re.compile("|".join((
    r"(?<![A-Za-z0-9._%+-])(?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})",
    r"\b(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\b[\"']?[ \t]*[=:][ \t]*[\"']?(?P<secret>[A-Za-z0-9/+_.-]{8,})",
    r"(?<![A-Za-z0-9])(?P<accesskey>(?:AKIA|ASIA)[A-Z0-9]{16})(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9])(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?)(?![A-Za-z0-9])",
    r"(?=[\d+(])(?:" + _NUMBERED_STREET + r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)",
    r"(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])",
    r"(?<![\w+-])(?P<card>[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?![\w-])",
    rf"(?<![\w+])(?<!\d[.,/-])(?P<dialled>(?:\+|00)[1-9]\d*{_GROUPS}|(?:\(0\d{{1,5}}\) ?\d{{1,8}}|0\d+){_GROUPS})",
    r"(?<![\w+])(?<!\d[.,/-])(?P<local>[6-9]\d\d(?:[ -]\d\d){3}|[89]\d[ -]\d{3}(?:[ -]\d\d){2}|8[ -]?\(?\d{3}\)?[ -]?\d{3}(?:[ -]\d\d){2})(?![\w-])",
    r"(?<![\w+])(?<!\d[.,/-])(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}|\+\d{9,14})(?![\w-]))",
    *_PERSONS[:2], _NAMED_STREET, *_PERSONS[2:],
)))
# Every text with a find has one of these.
_TRIGGER = r"@|\d{3}|\d\d[ /-]\d\d|\d\.\d|[=:]|AKIA|ASIA|" + "|".join(
    (*MALE_TITLES, *FEMALE_TITLES, *NEUTRAL_TITLES, *CUES, *_GENDERS, *PERSON_VERBS, rf"\d[A-Za-z]?,? [\pL.]+ ", r"\pL\.? \d"))
ENTITIES = "array<struct<kind:string,value:string>>"


def _luhn(digits: str) -> int:
    """Remainder of the card checksum; 0 is valid."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _iban_remainder(value: str) -> int:
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _name_parts(title: str | None, name: str) -> Iterator[tuple[str, str]]:
    """Each word of a name with its kind; what follows the last space, or a single word after a title, is the family name."""
    titles = set(re.findall(r"\w+", title or ""))
    gender = "male" if titles & set(MALE_TITLES) else "female" if titles & set(FEMALE_TITLES) else "given"
    family = name.rfind(" ") + 1 if title or " " in name else len(name)
    for word in re.finditer(_WORD, name):
        yield word[0], "family" if word.start() >= family else _GENDERS.get(word[0], gender)


def phone_length(value: str) -> int:
    """How much of a run of digit groups after a country code or leading 0 is a phone number; 0 if none of it is.

    Numbers have 8 to 15 digits with their country code, and 9 to 12 with a leading 0.
    Where a country's numbers have one length, groups after it are other numbers.
    """
    digits, groups = re.sub(r"\D", "", value), list(re.finditer(r"\d+", value))
    if value.startswith(("+", "00")):
        prefix = 0 if value[0] == "+" else 2
        code = re.match("1|7|3[34]|49|", digits[prefix:]).group()
        least, most = 8 + prefix, {"1": 11, "7": 11, "33": 11, "34": 11, "49": 13}.get(code, 15) + prefix + ("(0" in value)
    elif _DATE.match(value):
        return 0
    else:
        least, most = 9, 10 if re.match(r"0\d(?:[ ./-]\d\d){4}(?!\d)", value) else 12
    total = end = 0
    for group in groups:
        total += len(group[0])
        if total > most:
            break
        end = group.end() if total >= least else 0
    return end


def find_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and value of all personal data in a text.

    Once a text names a person, every mention of a part of that name in it counts, with the same kind.
    """
    found, kinds, spellings = [], {}, {}
    at = 0
    while match := _FOUND.search(text, at):
        kind, at = match.lastgroup, match.end()
        if kind in ("dialled", "local"):
            start = match.start()
            length = phone_length(match[0]) if kind == "dialled" else len(match[0])
            at = start + (length or re.match(r"\D*\d+", match[0]).end())
            if length:
                found.append((start, at, "phone", text[start:at]))
            continue
        if kind in ("street", "way"):
            found.append((*match.span(), "street", match[0]))
            continue
        if kind in ("name", "introduced", "person", "described"):
            for word, role in _name_parts(match["title"], match[kind]):
                spellings |= dict.fromkeys((word, word.upper(), word.capitalize()), word.lower())
                if kinds.get(word.lower(), "given") == "given":
                    kinds[word.lower()] = role
        elif kind != "iban" or _iban_remainder(match["iban"]) == 1:
            found.append((*match.span(kind), kind, match[kind]))
    if not kinds:
        yield from found
        return
    mention = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(spellings, key=len, reverse=True)))})(?!\w)")
    at = 0
    for entity in (*found, None):
        for match in mention.finditer(text, at, entity[0] if entity else len(text)):
            yield *match.span(), kinds[spellings[match[0]]], match[0]
        if entity:
            yield entity
            at = entity[1]


def identity(kind: str, value: str) -> str:
    """What makes two mentions the same entity: neither case (but in secrets) nor how numbers are grouped."""
    if kind in ("card", "phone", "iban"):
        return re.sub(r"[ ./()-]", "", value)
    return value if kind in ("secret", "accesskey") else value.lower()


SAME_LENGTH = 6


def _new_name(role: str, like: str, draws: list[int]) -> str:
    """A made-up name of a role in the script of ``like``."""
    beginning, middle, end = (part.split() for part in NAMES[role, "cyrillic" if re.match("[Ѐ-ӿ]", like) else "latin"])
    return beginning[draws[0] % len(beginning)] + middle[draws[1] % len(middle)] + end[draws[2] % len(end)]


def _new_street(value: str, draws: Iterator[int], names: int) -> str:
    """Another number and, of ``names`` parts, another name for a street; its kind and the small words stay."""
    def word(match: re.Match) -> str:
        old = match[0]
        if old[0].isdigit():
            return str(1 + next(draws) % 9) + "".join(str(next(draws) % 10) for _ in old[1:])
        if not old[0].isupper() or _STREET_WORDS.match(old):
            return old
        joined = re.search(rf"(?<=..)(?:{STREETS_JOINED})\Z", old)
        new = "-".join(_new_name("family", old, [next(draws) for _ in range(3)]) for _ in range(names))
        return new + (joined[0] if joined else "")
    return re.sub(r"\d+|(?<!\d)[^\W\d_]{2,}", word, value)


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The replacement of a value: the same for all its mentions, of the same length, script and format.

    Letters stay letters of the same case and digits stay digits. Phone numbers
    keep their country, cards their network and whether their checksum holds,
    account numbers a valid checksum, and e-mail addresses their top-level domain. Streets keep their
    kind. Names are built from syllables of the same gender and script; repeated attempts join several.
    Short values have few surrogates of their length. After ``SAME_LENGTH`` attempts, each
    further one is a character longer, so a free one is always found.
    """
    seed = hmac.new(key, f"{kind}\0{identity(kind, value)}\0{attempt}".encode(), hashlib.sha256).digest()
    stream = np.random.Generator(np.random.PCG64(int.from_bytes(seed))).integers(0, 1 << 30, (4 * len(value) + 8) * (1 + attempt)).tolist()
    if kind in ("male", "female", "given", "family"):
        parts = [_new_name(kind, value, stream[3 * i:]) for i in range(1 + (attempt + 1) // 2)]
        return "-".join(parts).upper() if value.isupper() and len(value) > 1 else "-".join(parts)
    if kind == "street":
        return _new_street(value, iter(stream), 1 + attempt // SAME_LENGTH)
    if kind == "ip":
        return ".".join(str(1 + s % 254) for s in stream[:4])
    fixed = {"card": 1, "iban": 4, "accesskey": 4}.get(kind, 0)
    if kind == "phone":
        fixed = len(re.match(r"(?:\+|00)(?:1|7|[2-689]\d)|\(?0|", value + "00").group())
    end = value.rfind(".") if kind == "email" else len(value)
    letters = 6 if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) else 26
    out, used = list(value), 0
    for i, c in enumerate(value[:end]):
        if not c.isalnum():
            continue
        s = stream[used]
        used += 1
        if i >= fixed:
            out[i] = (str(s % 10) if c.isdigit() else chr(ord("a") + s % letters) if c.islower() else chr(ord("A") + s % letters))
    if attempt > SAME_LENGTH and kind not in ("card", "iban"):
        place = 0 if kind == "email" else len(out)
        out[place:place] = [str(s % 10) if kind == "phone" else chr(ord("a") + s % letters) for s in stream[SAME_LENGTH - attempt:]]
    if kind == "card":
        valid, last = _luhn(re.sub(r"\D", "", value)) == 0, max(i for i, c in enumerate(out) if c.isdigit())
        if valid:
            out[last] = "0"
            out[last] = str(-_luhn(re.sub(r"\D", "", "".join(out))) % 10)
    if kind == "iban":
        out[2:4] = "00"
        out[2:4] = f"{98 - _iban_remainder(''.join(out)):02d}"
    return "".join(out)


def _triggered(texts: pa.Array) -> list[int]:
    return np.flatnonzero(pc.match_substring_regex(texts, _TRIGGER).to_numpy(zero_copy_only=False)).tolist()


def entities_of(texts: pa.Array) -> pa.Array:
    """The distinct personal data of each text."""
    texts = plain_texts(texts)
    rows: list[list] = [[] for _ in range(len(texts))]
    for i in _triggered(texts):
        rows[i] = [{"kind": k, "value": v} for k, v in sorted(
            {(kind, identity(kind, value)) for _, _, kind, value in find_entities(texts[i].as_py())})]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))


def replace_in_text(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """A text with surrogates in place of its personal data, and their number."""
    pieces, at, found = [], 0, 0
    for start, end, kind, value in find_entities(text):
        pieces += [text[at:start], surrogate(key, kind, value, attempts.get((kind, identity(kind, value)), 0))]
        at, found = end, found + 1
    return "".join([*pieces, text[at:]]), found


def _settle(entities: DataFrame, key: bytes) -> DataFrame:
    """Entities whose first surrogate is another entity's or itself occurs in the texts, with a free ``attempt``."""
    @F.arrow_udf("string")
    def propose(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([identity(k, surrogate(key, k, v, a)) for k, v, a in
                         zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())], pa.string())

    taken = entities.select("kind", F.col("value").alias("proposal"))
    waiting, settled = entities.withColumn("attempt", F.lit(0)), []
    while not waiting.isEmpty():
        proposed = stored(waiting.withColumn("proposal", propose("kind", "value", "attempt")), "surrogates")
        free = proposed.join(taken, ["kind", "proposal"], "left_anti").groupBy("kind", "proposal").agg(
            F.min("value").alias("value"))
        free = stored(free.join(proposed, ["kind", "proposal", "value"]), "surrogates")
        settled.append(free.where("attempt > 0").select("kind", "value", "attempt"))
        taken = taken.union(free.select("kind", "proposal"))
        waiting = proposed.join(free, ["kind", "value"], "left_anti").select(
            "kind", "value", (F.col("attempt") + 1).alias("attempt"))
    result = entities.select("kind", "value", F.lit(0).alias("attempt")).limit(0)
    for part in settled:
        result = result.union(part)
    return result


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and street addresses, phone, card, account and social-security numbers, IP addresses, secrets
    and names of persons by keyed surrogates.

    Persons are found by a title, a greeting or another phrase before the name, a
    common given name with a capitalised word after it, or a phrase such as "lives in"
    after two capitalised words; then every mention of a part of the name in that text
    is replaced. Streets need a house number.

    Returns ``document`` (a struct of all columns, with the new ``text``) and
    ``replaced`` (the number of replacements). The rest of a text stays as it is.

    An entity has one surrogate in all documents, and different entities have
    different ones, none of which occurs in the texts as real data: proposals are
    joined with each other and with the entities found, and those that clash are
    drawn anew until none does. Documents then only need to know their entities
    that were drawn anew; all other surrogates follow from the key.

    Null texts stay null and empty ones empty. Rows with a null ``doc_id`` are
    replaced without redrawn surrogates. An empty table gives no rows.
    """
    secret = key.encode()
    found = stored(docs.selectExpr("cast(doc_id as long) doc_id", "text").withColumn(
        "entity", F.explode(F.arrow_udf(entities_of, ENTITIES)("text")))
                   .select("doc_id", "entity.*"), "entities")
    redrawn = _settle(stored(found.select("kind", "value").distinct(), "entities"), secret)
    redrawn = stored(found.join(redrawn, ["kind", "value"]).groupBy(F.col("doc_id").alias("redrawn_doc")).agg(
        F.collect_list(F.struct("kind", "value", "attempt")).alias("redrawn")), "redrawn")

    @F.arrow_udf("text string, replaced long")
    def replace(texts: pa.Array, redrawn: pa.Array) -> pa.Array:
        plain = plain_texts(texts)
        new, count = plain.to_pylist(), np.zeros(len(texts), np.int64)
        for i in _triggered(plain):
            attempts = {(e["kind"], e["value"]): e["attempt"] for e in redrawn[i].as_py() or ()}
            new[i], count[i] = replace_in_text(new[i], secret, attempts)
        return pa.StructArray.from_arrays(
            [pc.if_else(texts.is_null(), None, pa.array(new, pa.string())), pa.array(count)], ["text", "replaced"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    rows = rows.join(redrawn, F.col("document.doc_id").cast("long") == F.col("redrawn_doc"), "left")
    return rows.withColumn("new", replace("document.text", "redrawn")).select(
        F.col("document").withField("text", F.col("new.text")).alias("document"), F.col("new.replaced").alias("replaced"))
