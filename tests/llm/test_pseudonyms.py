import ipaddress
import re
from datetime import datetime

from pyspark.sql.functions import array, col, floor, lit

from hyeto.llm.feistel import permute, make_symbol
from hyeto.llm.pseudonyms import (
    pseudonymise,
    pseudonymise_text,
    pseudonymised_documents,
)
from tests.llm.helpers import (
    create_documents_df,
    generate_text,
    read_table_rows,
    collect_sorted_rows,
)

# The key and all PII are synthetic test data.
SECRET_KEY = "made-up key"


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)) % 10
        == 0
    )


def is_iban(account):
    normalised = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalised[4:] + normalised[:4]))
        % 97
        == 1
    )


def make_date_parser(date_format):
    return lambda text: datetime.strptime(text, date_format)


PII_CASES = {
    "4111111111111111": (r"4\d{15}", passes_luhn),
    "4111-1111-1111-1111": (r"4\d{3}(-\d{4}){3}", passes_luhn),
    "3782 822463 10005": (r"3\d{3} \d{6} \d{5}", passes_luhn),
    "DE89 3704 0044 0532 0130 00": (r"DE\d\d( \d{4}){4} \d\d", is_iban),
    "203.0.113.7": (r"[\d.]+", ipaddress.IPv4Address),
    "+1 (202) 555-0143": (r"\+1 \(\d{3}\) \d{3}-\d{4}", bool),
    "202.555.0143": (r"\d{3}\.\d{3}\.\d{4}", bool),
    "+44 20 7946 0958": (r"\+44 \d\d \d{4} \d{4}", bool),
    "899-01-0001": (r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", bool),
    "2024-02-29": (".{10}", make_date_parser("%Y-%m-%d")),
    "29.02.2024": (".{10}", make_date_parser("%d.%m.%Y")),
    "02/29/2024": (".{10}", make_date_parser("%m/%d/%Y")),
    "Zoé.7@mail.example.com": (r"[A-Z][a-z][à-þ]\.\d@[a-z]{4}\.[a-z]{7}\.com", bool),
    'token = "' + "0a1b2c3d4e5f" * 3: ('token = "[0-9a-f]{36}', bool),
    "APP_ACCESS_KEY=zz/0000+ZZZZ1111aaaa": (
        r"APP_ACCESS_KEY=[g-z]{2}/\d{4}\+[G-Z]{4}\d{4}[a-f]{4}",
        bool,
    ),
    "Bearer " + "0a1b2c3d" * 3: ("Bearer [0-9a-f]{24}", bool),
    "2001:db8:0:1:2:8a2e:370:7334": ("2001:.+", ipaddress.IPv6Address),
    "2001:db8::8a2e:7334": (r"2001:\w{3}::\w{4}:\d{4}", ipaddress.IPv6Address),
    "00:00:5e:00:53:af": (r"(\w\w:){5}[a-f]{2}", bool),
    "00-00-5E-00-53-AF": (r"(\w\w-){5}[A-F]{2}", bool),
}
NON_PII_TEXT = (
    "4111111111111112, 256.1.1.1, 1.2.3.4.5, 2023-02-30, 666-12-3456, 4.0, a@b, 1850-01-01, "
    "12:30:45, face::add, 24-01-05-10-30-00, 0a:1b:2c:3d:4e:5f:6a:7b, Bearer responsibilities"
)


def test_feistel_network_permutes_entire_domain(spark):
    number = col("id")
    symbols = array(make_symbol(number % 7, 7), make_symbol(floor(number / 7), 30))
    permuted_df = spark.range(210).select(
        *(permute(symbols, lit(key)).alias(key) for key in "ab")
    )
    rows = collect_sorted_rows(permuted_df)
    assert [first for first, _ in rows] == [
        [low, high] for low in range(7) for high in range(30)
    ]
    assert sum(first == second for first, second in rows) < 10


def test_pseudonyms_are_valid_consistent_and_reversible(spark):
    long_text = f"{generate_text(1, 20_000)} {'; '.join(PII_CASES)}."
    texts = [*PII_CASES, long_text, NON_PII_TEXT, "", None]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (99, texts[0]), (99, texts[0])]
    )
    pseudonymised_df = pseudonymise(docs_df, SECRET_KEY)
    *outputs, _, duplicate_output = [
        row[1] for row in collect_sorted_rows(pseudonymised_df)
    ]
    pseudonyms = dict(zip(texts, outputs))

    assert (
        pseudonymised_df.columns == docs_df.columns and duplicate_output == outputs[0]
    )
    for value, (pattern, is_valid) in PII_CASES.items():
        assert pseudonyms[value] != value
        assert re.fullmatch(pattern, pseudonyms[value]) and is_valid(pseudonyms[value])
    assert outputs[-4:] == [
        f"{generate_text(1, 20_000)} {'; '.join(outputs[:-4])}.",
        NON_PII_TEXT,
        "",
        None,
    ]
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["+1 (202) 555-0143"][-4:] == pseudonyms["202.555.0143"][-4:]
    normalised_mac = pseudonyms["00-00-5E-00-53-AF"].lower().replace("-", ":")
    assert normalised_mac == pseudonyms["00:00:5e:00:53:af"]
    assert (
        len(
            {
                PII_CASES[date][1](pseudonyms[date])
                for date in PII_CASES
                if "2024" in date
            }
        )
        == 1
    )

    restored_col = pseudonymise_text(col("text"), SECRET_KEY, inverse=True).alias(
        "text"
    )
    assert collect_sorted_rows(
        create_documents_df(spark, enumerate(outputs)).select("doc_id", restored_col)
    ) == [*enumerate(texts)]
    assert (
        collect_sorted_rows(create_documents_df(spark, []).select(restored_col)) == []
    )


def test_sample_pii_is_replaced_without_python_udfs_or_shuffles(spark, sample_dir):
    pii_pattern = r"\d+@\w+\.example\.com|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[\da-fA-F]{40}|\d{16}"
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    result_df = pseudonymised_documents(spark, sample_dir)
    for doc_id, text, n_replaced in collect_sorted_rows(result_df):
        matches = re.findall(pii_pattern, texts[doc_id])
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert (text == texts.pop(doc_id)) == (not pii_values)
    assert not texts
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
