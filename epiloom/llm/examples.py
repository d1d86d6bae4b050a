"""Labelled training examples for the default PII and secret classifiers.

All values are synthetic and generated from a seed. Labels from your own corpus produce better
models; these examples cover the formats and the most common contexts.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Callable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from epiloom.sources.inline import create_inline_df

_FILLER_WORDS = "the of and to in is that for with as we it on this from are was by please see our new".split()
# Common given names and role accounts, which are likely email local parts.
MAILBOX_NAMES = tuple(
    """adam ahmed alex alice ana andrea andrew anna anne ben bob carla carlos chris daniel david elena emily emma eric
    farid fatima george greta hans hugo ines ivan james jane jean jim joe john jon jose juan julia kate kim laura lena
    li linda lisa luis maria marie martin mary michael mike mohammed olga paul pedro peter pierre priya raj robert sam
    sara sarah sofia steve susan thomas tom wei admin hello info postmaster webmaster""".split()
)
# Words that often precede "at <domain>" in ordinary prose and are not email local parts.
PROSE_WORDS = tuple(
    """us me them him her it you here there now today online directly available more details information form page
    team staff work works worked working found hosted located published live look shop jobs account""".split()
)
_OBFUSCATED_EMAIL_FORMATS = (
    "{} [at] {} [dot] {}",
    "{}(at){}.{}",
    "{}[at]{}[dot]{}",
    "{} at {} dot {}",
    "{} @ {}.{}",
)
_ALPHANUMERIC = string.ascii_letters + string.digits

# Context prefixes for each kind of PII, and for numbers that are not PII.
_PII_PREFIXES = {
    "email": ("email ", "Contact: ", "write to ", "you can reach me: ", "E-mail: "),
    "ip": ("client ", "IP address ", "login from ", "visitor ip="),
    "card": (
        "card ",
        "Visa ending soon: ",
        "credit card number ",
        "Karte Nr. ",
        "debit card: ",
    ),
    "phone": (
        "call ",
        "Tel. ",
        "phone: ",
        "call me on ",
        "Mobile ",
        "fax ",
        "Telefon: ",
        "my cell is ",
    ),
    "ssn": ("SSN ", "social security number ", "ssn: ", "taxpayer no. "),
    "iban": ("IBAN ", "bank account ", "transfer to ", "Konto: "),
    "birth": (
        "born ",
        "born on ",
        "date of birth: ",
        "DOB ",
        "geboren am ",
        "birthday ",
    ),
    "secret": (
        'token = "',
        "api_key=",
        "password: ",
        "SECRET_KEY='",
        '"access_token": "',
        "secret = ",
    ),
}
_NON_PII_PREFIXES = (
    *(
        "order ",
        "Order no. ",
        "invoice #",
        "serial number ",
        "ISBN ",
        "version ",
        "build ",
        "SKU ",
        "part ",
    ),
    *(
        "tracking code ",
        "ticket ",
        "total: $",
        "pages ",
        "released ",
        "published on ",
        "updated ",
        "id=",
        "ref/",
    ),
)

# Variable names, value fragments and file paths used to build the secret examples.
_SECRET_NAMES = "token api_key apiKey secret client_secret access_token AUTH_TOKEN private_key SECRET_KEY".split()
_PASSWORD_NAMES = "password passwd pwd DB_PASSWORD".split()
_NON_SECRET_NAMES = "commit sha256 checksum etag id request_id integrity revision digest image build hash".split()
_KEY_PREFIXES = ("ghp_", "sk_live_", "sk-", "xoxb-", "AIza", "glpat-")
_PLACEHOLDERS = (
    "your_api_key_here",
    "changeme",
    "${SECRET_VALUE}",
    "<password>",
    "0" * 32,
    "********",
)
_PRODUCTION_PATHS = (
    "src/config.py",
    ".env",
    "deploy/values.yaml",
    "app/settings.js",
    "run.sh",
    "notes.txt",
    "web",
    "",
)
_SAMPLE_PATHS = (
    "tests/test_client.py",
    "docs/example.md",
    "test/fixtures/user.json",
    "examples/sample.env",
)
_IDENTIFIER_WORDS = "get set user name request response handler manager config value client server data list".split()


def generate_pii_examples(
    spark: SparkSession, n_examples: int = 7000, seed: int = 1
) -> DataFrame:
    """Generate short texts labelled with their PII ``spans``. About half are hard negatives with no PII."""
    rng = Random(seed)
    rows = []
    for _ in range(n_examples):
        is_ambiguous_email = rng.random() < 0.15
        kind = "email" if is_ambiguous_email else rng.choice(list(_PII_PREFIXES))
        prefix, value, is_pii = (
            _generate_ambiguous_email_case(rng)
            if is_ambiguous_email
            else _generate_pii_case(rng, kind)
        )
        before = _random_prose(rng) + prefix
        text = before + value + rng.choice((" ", ". ", ", ", "\n")) + _random_prose(rng)
        rows.append((text, [(kind, len(before), len(before) + len(value))] * is_pii))
    return create_inline_df(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_pii_case(rng: Random, kind: str) -> tuple[str, str, bool]:
    """Return ``(prefix, value, is_pii)``. Unambiguous values are always PII; ambiguous ones need a PII prefix."""
    unambiguous, ambiguous, negative = _generate_pii_values(rng, kind)
    pii_prefix = rng.choice(_PII_PREFIXES[kind])
    non_pii_prefix = rng.choice(_NON_PII_PREFIXES)
    cases = [
        (pii_prefix, unambiguous or ambiguous, True),
        (pii_prefix, ambiguous, True),
    ]
    cases += [("", negative, False), (non_pii_prefix, negative, False)]
    cases += [("", unambiguous, True)] * 2 if unambiguous else [("", ambiguous, False)]
    if kind == "secret":
        cases += [(pii_prefix, negative, False)] * 3 + [(pii_prefix, ambiguous, True)]
    elif kind not in ("email", "ip"):
        cases += [("", ambiguous, False), (non_pii_prefix, ambiguous, False)]
    return rng.choice(cases)


def _generate_ambiguous_email_case(rng: Random) -> tuple[str, str, bool]:
    """Return ``(prefix, value, is_email)`` for a plain "word at domain.com" phrase.

    The phrase is labelled as prose unless the word looks like a mailbox name or an email prefix marks it as one.
    """
    prefix = rng.choice(_PII_PREFIXES["email"])
    name = rng.choice(MAILBOX_NAMES)
    word = _random_word(rng)
    mailbox = rng.choice(
        (name, name, f"{word}{rng.randint(1, 99)}", f"{word}{rng.choice('._')}{name}")
    )
    optional_prefix = rng.choice(("", prefix))
    number = rng.choice(("19.99", "2020", "v2.1", "50%"))
    prefix, local_part, is_email = rng.choice(
        [
            *[(optional_prefix, mailbox, True)] * 2,
            (prefix, word, True),
            *[(optional_prefix, rng.choice(PROSE_WORDS), False)] * 2,
            ("", rng.choice((word, word.title(), f"{word}ing", number)), False),
            (f"{optional_prefix}{_random_word(rng)} ", word, False),
        ]
    )
    domain = (
        rng.choice(("", "", "www.", "docs."))
        + _random_word(rng)
        + rng.choice((".com", ".org", ".de", ".io"))
    )
    return prefix, f"{local_part} at {domain}", is_email


def _generate_pii_values(rng: Random, kind: str) -> tuple[str | None, str, str]:
    def random_digits(*masks: str) -> str:
        return "".join(
            rng.choice(string.digits) if char == "#" else char
            for char in rng.choice(masks)
        )

    def format_in_groups(text: str, separators: tuple[str, ...]) -> str:
        return rng.choice(separators).join(
            text[start : start + 4] for start in range(0, len(text), 4)
        )

    if kind == "email":
        user = rng.choice(
            (rng.choice(MAILBOX_NAMES), _random_word(rng) + _random_word(rng))
        ) + random_digits("", "##", ".k")
        tld = rng.choice(("com", "org", "de", "net"))
        address = rng.choice(_OBFUSCATED_EMAIL_FORMATS).format(
            user, _random_word(rng) + rng.choice(("", _random_word(rng))), tld
        )
        return (
            address,
            address,
            f"{_random_word(rng)} at {rng.choice(_FILLER_WORDS)} dot {_random_word(rng)}",
        )
    if kind == "ip":
        groups = [f"{rng.getrandbits(16):x}" for _ in range(rng.choice((2, 4, 6)))]
        address = "2001:db8:" + ":" * (len(groups) < 6) + ":".join(groups)
        return address, address, random_digits("##:##:##", "#:##:##", "#:#:#")
    if kind == "card":
        payload = random_digits("4##############", "5##############")
        checksum = (
            -sum(
                sum(divmod(int(digit) * (2 - i % 2), 10))
                for i, digit in enumerate(payload)
            )
            % 10
        )
        invalid_number = format_in_groups(
            payload + str((checksum + rng.randint(1, 9)) % 10), ("", " ", "-")
        )
        return (
            format_in_groups(payload + str(checksum), ("", " ", "-", ".")),
            invalid_number,
            invalid_number,
        )
    if kind == "phone":
        unambiguous = random_digits(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "(0##) #### ####",
        )
        ambiguous = random_digits(
            "##########", "### ### ###", "0### #######", "###-####", "### ### ####"
        )
        negative = random_digits(
            "19##-20##",
            "##.##",
            "###.###.###",
            "## ### ###",
            "##-##",
            "###.###.##.###",
            "1#########",
        )
        return unambiguous, ambiguous, negative
    if kind == "secret":
        alphabet = rng.choice(("0123456789abcdef", _ALPHANUMERIC + string.digits))
        opaque_token = "".join(
            rng.choices(alphabet, k=rng.choice((12, 16, 24, 32, 40)))
        )
        prefix = rng.choice(("AKIA", rng.choice(_KEY_PREFIXES)))
        alphabet, length = (
            (string.ascii_uppercase + string.digits, 16)
            if prefix == "AKIA"
            else (_ALPHANUMERIC, 36)
        )
        negative = (
            *_PLACEHOLDERS,
            *(
                separator.join(rng.sample(_IDENTIFIER_WORDS, 3))
                for separator in ("_", "_", "-", "")
            ),
        )
        return (
            prefix + "".join(rng.choices(alphabet, k=length)),
            opaque_token,
            rng.choice(negative),
        )
    if kind == "ssn":
        return (
            random_digits("###-##-####"),
            random_digits("#########", "### ## ####"),
            random_digits("#########"),
        )
    if kind == "iban":
        country, account = rng.choice(("DE", "ES", "FR", "AT")), random_digits(
            "#" * 16, "#" * 18, "#" * 20
        )
        checksum = (
            98
            - int(account + "".join(str(int(letter, 36)) for letter in country) + "00")
            % 97
        )
        invalid_number = format_in_groups(
            f"{country}{(checksum + rng.randint(1, 90)) % 97:02d}{account}", ("", " ")
        )
        return (
            format_in_groups(f"{country}{checksum:02d}{account}", ("", " ")),
            invalid_number,
            invalid_number,
        )
    day = rng.randint(1, 28)
    month = rng.randint(1, 12)
    year = rng.randint(1930, 2024)
    date = rng.choice(
        (
            f"{day}.{month}.{year}",
            f"{month:02d}/{day:02d}/{year}",
            f"{year}-{month:02d}-{day:02d}",
        )
    )
    return None, date, date


def generate_secret_examples(
    spark: SparkSession, n_examples: int = 4000, seed: int = 1
) -> DataFrame:
    """Generate findings labelled ``is_secret``: a ``value``, the text ``before`` and ``after`` it, and a ``path``."""
    rng = Random(seed)
    rows = []
    for _ in range(n_examples):
        name, value, path, is_secret = _generate_secret_case(rng)
        quote = rng.choice(('"', "'", ""))
        prefix = name and name + rng.choice((" = ", "=", ": ")) + quote
        after = (name and quote) + rng.choice((" ", "\n", ",\n")) + _random_prose(rng)
        rows.append((value, _random_prose(rng) + prefix, after, path, is_secret))
    return create_inline_df(
        spark,
        rows,
        "value string, before string, after string, path string, is_secret boolean",
    )


def _generate_secret_case(rng: Random) -> tuple[str, str, str, bool]:
    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def one_of(*factories: Callable[[], str]) -> str:
        return rng.choice(factories)()

    def random_base64url(n_bytes: int) -> str:
        return base64.urlsafe_b64encode(rng.randbytes(n_bytes)).decode().rstrip("=")

    opaque_token = one_of(
        lambda: random_string("0123456789abcdef", 32, 40, 64),
        lambda: random_string(_ALPHANUMERIC, 20, 24, 32, 48),
        lambda: base64.b64encode(rng.randbytes(rng.choice((24, 30, 32)))).decode(),
        lambda: str(uuid.UUID(int=rng.getrandbits(128))),
    )
    known_format_secret = one_of(
        lambda: "AKIA" + random_string(string.ascii_uppercase + "234567", 16),
        lambda: rng.choice(_KEY_PREFIXES) + random_string(_ALPHANUMERIC, 24, 36, 48),
        lambda: f"eyJ{random_base64url(24)}.eyJ{random_base64url(60)}.{random_base64url(32)}",
        lambda: f"-----BEGIN PRIVATE KEY-----\n{random_string(_ALPHANUMERIC, 64, 256, 1024)}\n",
    )
    words = rng.sample(_IDENTIFIER_WORDS, 4)
    identifier = rng.choice(
        (
            "".join(map(str.title, words)),
            "_".join(words) + "_v2",
            "/".join(words) + "/2024",
        )
    )
    placeholder = rng.choice((*_PLACEHOLDERS, "x" * rng.randint(8, 40)))
    secret_name = rng.choice(_SECRET_NAMES)
    password_name = rng.choice(_PASSWORD_NAMES)
    production_path = rng.choice(_PRODUCTION_PATHS)
    any_path = rng.choice(_PRODUCTION_PATHS + _SAMPLE_PATHS)
    cases = [
        *[(secret_name, opaque_token, production_path, True)] * 3,
        (rng.choice((secret_name, "")), known_format_secret, any_path, True),
        ("", known_format_secret, production_path, True),
        (
            password_name,
            random_string(_ALPHANUMERIC + "!#%", 8, 10, 14),
            production_path,
            True,
        ),
        (secret_name, opaque_token, rng.choice(_SAMPLE_PATHS), False),
        (rng.choice(_NON_SECRET_NAMES), opaque_token, any_path, False),
        (
            "",
            rng.choice((opaque_token, random_string(string.digits, 16, 19))),
            any_path,
            False,
        ),
        (rng.choice((secret_name, "")), identifier, any_path, False),
        (rng.choice((secret_name, password_name)), placeholder, any_path, False),
        (
            "",
            _random_word(rng)
            + _random_word(rng)
            + _random_word(rng)
            + random_string(string.digits, 1, 2),
            any_path,
            False,
        ),
    ]
    return rng.choice(cases)


def _random_word(rng: Random) -> str:
    return "".join(
        rng.choice("bcdfghlmnprst") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )


def _random_prose(rng: Random) -> str:
    return "".join(
        rng.choice((rng.choice(_FILLER_WORDS), _random_word(rng))) + " "
        for _ in range(rng.randint(0, 7))
    )
