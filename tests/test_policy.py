"""Tests for password policy validation. All passwords here are synthetic."""

from string import ascii_lowercase, ascii_uppercase

from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.functions.policy import ValidationPolicy
from playledger.operators.validation import check_policy, split_by_policy

EXPECTED_VIOLATIONS = {
    "Spark#42": "",
    "Spar#42": "length",
    "spark#42": "upper",
    "SPARK#42": "lower",
    "Spark#xy": "digit",
    "Spark942": "special",
    "Spark #42": "alphabet",
    "Spark_42": "special,alphabet",
    "Spark#42가": "alphabet",
    "Spark#x٣": "",
    "Spark#x²": "digit,alphabet",
    "Spar#x\U0001d7d8": "length",
    "Spark#42\n": "",
    "Spar#42\n": "length",
    "Spark#42\r\n": "alphabet",
    "Spark#42\n\n": "alphabet",
    "Spark#42" * 50_000: "",
    "": "length,lower,upper,digit,special",
    None: "null",
}


def make_candidates_df(spark, candidates):
    return spark.createDataFrame([(text,) for text in candidates], "candidate string")


def violations(spark, candidates, *policy):
    checked_df = check_policy(
        make_candidates_df(spark, candidates), "candidate", *policy
    )
    return dict(checked_df.select("candidate", "violations").collect())


def is_valid_password(candidate):
    text = candidate.removesuffix("\n")
    char_classes = [
        ascii_lowercase,
        ascii_uppercase,
        filter(str.isdecimal, text),
        "!#$%&*?@",
    ]
    matches = [set(text).intersection(char_class) for char_class in char_classes]
    return len(text) >= 8 and all(matches) and set.union(*matches) == set(text)


def test_violations_are_listed_in_rule_order(spark):
    assert violations(spark, EXPECTED_VIOLATIONS) == EXPECTED_VIOLATIONS


def test_accepts_all_unicode_decimal_digits(spark):
    digits = filter(str.isdecimal, map(chr, range(0x20000)))
    assert set(violations(spark, (f"Spark#x{digit}" for digit in digits)).values()) == {
        ""
    }


def test_applies_custom_policy_rules(spark):
    policy = ValidationPolicy(
        min_length=4, classes={"number": "0-9"}, closed_alphabet=False
    )
    expected = {"a b1": "", "abc": "length,number"}
    assert violations(spark, expected, policy) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aZ9٣#@\n\r_é\U0001f600", max_size=4), min_size=60, max_size=60)
)
def test_split_by_policy_separates_valid_and_invalid_rows(spark, suffixes):
    candidates = [
        prefix + suffix
        for prefix in ("Spark#", "Spark#4", "spark42")
        for suffix in suffixes
    ]
    accepted_df, rejected_df = split_by_policy(
        make_candidates_df(spark, candidates), "candidate"
    )
    for df, is_valid in ((accepted_df, True), (rejected_df, False)):
        expected = [text for text in candidates if is_valid_password(text) == is_valid]
        assert sorted(row.candidate for row in df.collect()) == sorted(expected)
