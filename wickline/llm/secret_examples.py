"""Synthetic training data for secret detection, for teams with no triaged findings of their own.

All values are randomly generated; none is, or ever was, a real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from wickline.llm.secret_features import DICTIONARY, KEY_PREFIXES

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_WORDS = sorted(word.decode() for word in DICTIONARY)
_SECRET_NAMES = (
    "access_token api_key apiKey auth_token Bearer client_secret credentials DB_PASSWORD key "
    "passphrase password private_key pwd secret SECRET_KEY token TOKEN"
).split()
_PASSWORD_NAMES = [
    name for name in _SECRET_NAMES if "pass" in name.lower() or name == "pwd"
]
_ASSIGNMENTS = ("{} = ", "{}=", "{}: ", "{}    = ", '"{}": ', "'{}' => ", "--{} ")
_NON_SECRET_NAMES = (
    "build_id checksum commit digest ETag fingerprint hash id integrity md5 order request_id "
    "revision serial sha1 sha256 trace_id uuid version"
).split()
_PRODUCTION_PATHS = (
    ".env",
    "config/production.yaml",
    "deploy/settings.json",
    "app/client.py",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "package-lock.json",
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled secrets and false positives (digests, ids and placeholders)."""
    generator = _FindingGenerator(seed)
    return spark.createDataFrame(
        [generator.finding() for _ in range(count)], FINDINGS_SCHEMA
    )


class _FindingGenerator(random.Random):
    def finding(self) -> tuple[str, str, str, str | None, bool]:
        is_secret = self.random() < 0.45
        before, candidate, after = self._secret() if is_secret else self._false_alarm()
        use_sample_path = self.random() < (0.2 if is_secret else 0.6)
        path = self.choice(
            [None, self.choice(_SAMPLE_PATHS if use_sample_path else _PRODUCTION_PATHS)]
        )
        return (
            candidate,
            f"{self._prose()} {before}",
            f"{after} {self._prose()}",
            path,
            is_secret,
        )

    def _secret(self) -> tuple[str, str, str]:
        generator_weights = {
            lambda: self._named(_SECRET_NAMES, self._random_string()): 35,
            lambda: self._named(_SECRET_NAMES, self._password()): 13,
            lambda: self._named(_SECRET_NAMES, self._issued_key()): 8,
            lambda: self._assigned(_PASSWORD_NAMES, self._chosen_password()): 12,
            lambda: self._assigned(_PASSWORD_NAMES, self._passphrase()): 7,
            lambda: ("", self._issued_key(), ""): 12,
            lambda: self._in_url(
                self.choice([self._password, self._chosen_password])()
            ): 7,
            self._key_block: 6,
        }
        return self.choices(list(generator_weights), generator_weights.values())[0]()

    def _false_alarm(self) -> tuple[str, str, str]:
        generator_weights = {
            lambda: self._named(_NON_SECRET_NAMES, self._random_string()): 22,
            lambda: self._named(_SECRET_NAMES, self._placeholder()): 14,
            lambda: self._named(_SECRET_NAMES, self._identifier()): 8,
            lambda: self._assigned(_SECRET_NAMES, self._reference()): 7,
            lambda: self._assigned(_SECRET_NAMES, self._message()): 6,
            lambda: (
                f"{self.choice(_SECRET_NAMES)}: ",
                self._word_in_sentence(),
                "",
            ): 5,
            lambda: self._in_url(self._placeholder()): 4,
            lambda: self._named(
                _NON_SECRET_NAMES + [self._word()] * 20, self._anything()
            ): 12,
            lambda: ("", self._anything(), ""): 24,
        }
        return self.choices(list(generator_weights), generator_weights.values())[0]()

    def _anything(self) -> str:
        number = self._draw(string.digits, self.randint(8, 24))
        blob = self._draw(_BASE64, self.randint(60, 600))
        return self.choice(
            [self._identifier(), self._random_string(), self._word(), number, blob]
        )

    def _named(self, names: list[str], value: str) -> tuple[str, str, str]:
        if self.random() < 0.2:
            return f"{self.choice(names)} ", value, ""
        return self._assigned(names, value)

    def _assigned(self, names: list[str], value: str) -> tuple[str, str, str]:
        name = self.choice(names)
        quote = self.choice(['"', "'", '"' if " " in value else ""])
        if self.random() < 0.1:
            return f"<{name}>", value, f"</{name}>"
        return self.choice(_ASSIGNMENTS).format(name) + quote, value, quote

    def _key_block(self) -> tuple[str, str, str]:
        separator = "\n" + self.choice(["", "", "    "])
        lines = [self._draw(_BASE64, 64) for _ in range(self.randint(1, 12))]
        if self.random() < 0.3:
            lines[:0] = [
                "Proc-Type: 4,ENCRYPTED",
                f"DEK-Info: {self._draw(_HEX.upper(), 32)}",
                "",
            ]
        header, footer = (
            f"-----{marker} PRIVATE KEY-----" for marker in ("BEGIN", "END")
        )
        return header + separator, separator.join(lines), separator + footer

    def _in_url(self, password: str) -> tuple[str, str, str]:
        return (
            f"postgres://{self.choice(_WORDS)}:",
            password,
            f"@{self._word()}.example.com/",
        )

    def _random_string(self) -> str:
        if self.random() < 0.1:
            return str(uuid.UUID(int=self.getrandbits(128), version=4))
        alphabet = self.choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64])
        return self._draw(alphabet, self.choice([16, 20, 24, 32, 40, 44, 64, 128]))

    def _issued_key(self) -> str:
        prefix = self.choice(KEY_PREFIXES).decode()
        if prefix.isupper():
            return prefix + self._draw(string.ascii_uppercase + string.digits, 16)
        return prefix + self._draw(
            _ALPHANUMERIC, self.randint(20, 150 if prefix == "eyJ" else 50)
        )

    def _password(self) -> str:
        return self._draw(
            _ALPHANUMERIC + string.digits + "!#$%&()*;?@^", self.randint(8, 20)
        )

    def _chosen_password(self) -> str:
        word = self.choice([str.title, str.title, str.lower])(self._spoken_word())
        if self.random() < 0.3:
            word = word.translate(str.maketrans("aeios", "@310$"))
        return (
            word
            + self._draw(string.digits, self.randint(1, 4))
            + self.choice(["", *"!!#$?"])
        )

    def _passphrase(self) -> str:
        return self.choice("  -").join(
            self._spoken_word() for _ in range(self.randint(3, 7))
        )

    def _reference(self) -> str:
        templates = (
            "{}.{}",
            "{}_{}()",
            '{}.get("{}")',
            "{}['{}']",
            "${}_{}",
            "{{{{ {}_{} }}}}",
        )
        return self.choice(templates).format(self._spoken_word(), self.choice(_WORDS))

    def _message(self) -> str:
        words = [
            *self.sample(_WORDS, self.randint(2, 5)),
            self._spoken_word()[: self.randint(2, 6)],
        ]
        return " ".join(self.sample(words, len(words))).capitalize()

    def _word_in_sentence(self) -> str:
        return self._spoken_word() + self.choice(["", *",.;"])

    def _spoken_word(self) -> str:
        syllable_parts = ("bcdfghklmnprstvw", "aeiou", ["", *"lmnrst"])
        return "".join(
            self.choice(letters) for letters in syllable_parts * self.randint(2, 3)
        )

    def _placeholder(self) -> str:
        words = self.choice("_-").join(self.sample(_WORDS, self.randint(1, 4)))
        filler = (
            self.choice(["x", "X", "*", "0", "1234567890", string.ascii_lowercase]) * 40
        )
        choices = [words, words.upper(), f"<{words}>", f"${{{words.upper()}}}"]
        prefix = self.choice([b"", self.choice(KEY_PREFIXES)]).decode()
        return self.choice([*choices, *[prefix + filler[: self.randint(8, 40)]] * 2])

    def _identifier(self) -> str:
        words = [
            *self.sample(_WORDS, self.randint(2, 5)),
            self.choice(["2", "v1", "64", "2024"]),
        ]
        if self.random() < 0.4:
            words = [self._spoken_word() for _ in range(self.randint(2, 3))]
            return self.choice(["", "NS", "X"]) + "".join(map(str.title, words))
        return self.choice(
            ["".join(map(str.title, words)), self.choice("_-/.").join(words)]
        )

    def _word(self) -> str:
        return self._draw(string.ascii_lowercase, self.randint(2, 16))

    def _prose(self) -> str:
        words = [self._word() for _ in range(self.randint(0, 5))]
        return " ".join(
            self.choice(_WORDS) if self.random() < 0.3 else word for word in words
        )

    def _draw(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
