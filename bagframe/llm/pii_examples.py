"""Synthetic PII training data for corpora without annotations. All values are randomly generated."""

import random
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bagframe.llm.pii_candidates import COMMON_TLDS, iban_remainder, luhn_remainder
from bagframe.sources.tables import create_local_dataframe

PII_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Each placeholder in a template is replaced with a random character from its character set.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_letters + string.digits,
    "`": string.ascii_lowercase,
}

PHONE_FORMATS = (
    "+1 (###) ###-####",
    "+1-%##-###-####",
    "+%# %# #### ####",
    "+%# %## #######",
    "+%# % ## ## ## ##",
    "+%##########",
    "(%##) ###-####",
    "%##-###-####",
    "%##.###.####",
    "0%# #### ####",
    "0% ## ## ## ##",
)
AMBIGUOUS_PHONE_FORMATS = ("%#########", "%##-####", "0%## ######")
EMAIL_SEPARATORS = (
    ("@", "."),
    (" @ ", "."),
    (" [at] ", " [dot] "),
    ("(at)", "."),
    (" at ", " dot "),
)
CARD_GROUPINGS = ((16,), (4, 4, 4, 4), (15,), (4, 6, 5))
PUNCTUATION = ("", "", "", "", ".", ",", "!!", ")", " |", "***", "\n")


class _SyntheticValueGenerator:
    """Generates random values and phrases of ``(text, kind)`` parts. The kind is None for context and hard negatives."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *templates: str) -> str:
        return "".join(
            self.random.choice(PLACEHOLDERS.get(char, char))
            for char in self.random.choice(templates)
        )

    def word(self) -> str:
        return self.pick("`" * self.random.randint(2, 11))

    def email(self) -> str:
        local_part = self.word() + self.pick("", ".``````", "##", ".##", "é``")
        at, dot = self.random.choice(EMAIL_SEPARATORS)
        return f"{local_part}{at}{self.word()}{dot}{self.random.choice(COMMON_TLDS)}"

    def ipv4(self) -> str:
        return ".".join(str(self.random.randint(1, 255)) for _ in range(4))

    def card(self, is_valid: bool) -> str:
        grouping = self.random.choice(CARD_GROUPINGS)
        payload = self.random.choice("3456" if is_valid else string.digits) + self.pick(
            "#" * (sum(grouping) - 2)
        )
        digits = iter(
            payload
            + str(
                (
                    self.random.randint(1, 9) * (not is_valid)
                    - luhn_remainder(payload + "0")
                )
                % 10
            )
        )
        return self.random.choice(" -").join(
            "".join(next(digits) for _ in range(size)) for size in grouping
        )

    def iban(self) -> str:
        country, account = self.pick("DE", "FR", "ES", "AT"), self.pick(
            "#" * 16, "#" * 18, "#" * 20
        )
        iban = f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
        return self.pick("", " ").join(iban[i : i + 4] for i in range(0, len(iban), 4))

    def date(self) -> str:
        date_format = self.pick("{2}-{1:02}-{0:02}", "{0:02}.{1:02}.{2}", "{1}/{0}/{2}")
        return date_format.format(
            self.random.randint(1, 28),
            self.random.randint(1, 12),
            self.random.randint(1930, 2025),
        )

    def phrase(self) -> list[tuple[str, str | None]]:
        pick = self.pick
        factories: list[Callable[[], list[tuple[str, str | None]]]] = [
            lambda: [
                (pick("", "", "email: ", "write to "), None),
                (self.email(), "email"),
            ],
            lambda: [(pick("", "", "IP ", "login from "), None), (self.ipv4(), "ip")],
            lambda: [(pick("2001:~~~:~~~~::~~~~:~~", "2~~~" + ":~~~~" * 7), "ip")],
            lambda: [
                (pick("", "", "card ", "Visa: "), None),
                (self.card(is_valid=True), "card"),
            ],
            lambda: [
                (pick("card number: ", "credit card "), None),
                (self.card(is_valid=False), "card"),
            ],
            lambda: [
                (pick("", "", "call ", "Tel.: "), None),
                (pick(*PHONE_FORMATS), "phone"),
            ],
            lambda: [
                (pick("phone: ", "call ", "fax "), None),
                (pick(*AMBIGUOUS_PHONE_FORMATS), "phone"),
            ],
            lambda: [(pick("", "IBAN ", "account: "), None), (self.iban(), "iban")],
            lambda: [
                (pick("", "SSN ", "social security no. "), None),
                (pick("1##-%#-####", "5##-%#-####"), "ssn"),
            ],
            lambda: [("SSN: ", None), (pick("4########"), "ssn")],
            lambda: [
                (pick("born ", "born on ", "DOB: ", "date of birth: "), None),
                (self.date(), "birth_date"),
            ],
            lambda: [
                (pick('token = "', 'api_key="', 'secret: "'), None),
                (self.key(), "secret"),
                ('"', None),
            ],
            lambda: [
                (pick("password: ", "passwd=", "Bearer "), None),
                (pick("^^^^#`^^!", self.key()), "secret"),
            ],
            lambda: [(pick("sk-", "ghp_", "AKIA", "xoxb-") + self.key(), "secret")],
            lambda: [
                (pick(*PHONE_FORMATS[:2]), "phone"),
                (" ", None),
                (self.ipv4(), "ip"),
            ],
            lambda: [
                (pick(*PHONE_FORMATS[:2]), "phone"),
                (" ", None),
                (self.card(is_valid=True), "card"),
            ],
            lambda: [
                (self.ipv4(), "ip"),
                (" ", None),
                (self.card(is_valid=True), "card"),
            ],
            lambda: [(pick("#" * 16) + " ", None), (self.card(is_valid=True), "card")],
            lambda: [
                (
                    pick("", "", "order ", "tracking no. ") + self.card(is_valid=False),
                    None,
                )
            ],
            lambda: [
                (
                    pick("", "", "invoice ", "ID: ")
                    + pick("#" * self.random.randint(7, 12)),
                    None,
                )
            ],
            lambda: [
                (
                    pick(
                        "ISBN 978-#-###-#####-#",
                        "order no. %##-###-####",
                        "serial ###-##-####",
                    ),
                    None,
                )
            ],
            lambda: [
                (
                    pick(
                        "%## ### ###",
                        "%.###.###",
                        "%###.#####",
                        "19##-20##",
                        "# ## ### ## # ####",
                    ),
                    None,
                )
            ],
            lambda: [
                (
                    pick(
                        "version %.#.%###.##",
                        "%%%.9##.##.#",
                        "1#:3#:2#",
                        "~~:~~:~~:~~:~~:~~",
                    ),
                    None,
                )
            ],
            lambda: [(pick("", "on ", "updated: ", "due ") + self.date(), None)],
            lambda: [
                (
                    pick("", "commit ", "sha256: ", "checksum=")
                    + pick("~" * 32, "~" * 40, "~" * 64),
                    None,
                )
            ],
            lambda: [
                (
                    pick(
                        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
                        "https://``````.org/``````/`````/20##/##",
                    ),
                    None,
                )
            ],
            lambda: [
                (
                    pick("note: ", "name=", "the key: ", "password: ")
                    + pick("````````", "required"),
                    None,
                )
            ],
            lambda: [
                (
                    pick(
                        "`````@``````",
                        "``` @ #.##",
                        "```` at ``` dot `````",
                        "AB## #### #### ####",
                    ),
                    None,
                )
            ],
        ]
        return self.random.choice(factories)()

    def key(self) -> str:
        return self.pick("~" * 32, "~" * 40, "#" + "^" * 19, "#" + "^" * 35)

    def example(self) -> tuple[str, list[dict]]:
        text, spans = "", []
        for _ in range(self.random.randint(1, 3)):
            text += "".join(
                f"{self.word()} "
                for _ in range(self.random.randint(0 if not text else 1, 6))
            )
            for part, kind in self.phrase():
                if kind:
                    spans.append(
                        {"kind": kind, "start": len(text), "end": len(text) + len(part)}
                    )
                text += part
            text += self.random.choice(PUNCTUATION) + " "
        return text + self.word(), spans


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate short annotated texts (``doc_id``, ``text``, ``spans``) with every kind of PII, plus hard negatives."""
    generator = _SyntheticValueGenerator(seed)
    examples = [(doc_id, *generator.example()) for doc_id in range(count)]
    return create_local_dataframe(
        spark, examples, f"doc_id long, text string, spans {PII_SPANS_TYPE}"
    )
