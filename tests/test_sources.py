"""Tests for reading with declared schemas, including JDBC reads from Spark's embedded Derby."""

from datetime import date

import pytest
from covercount.report.visitors import monthly_visitors
from covercount.sources.schemas import conform_to_schema
from tests.support import collect_sorted_tuples

# Dummy credentials; the embedded database does not check them.
DB_CREDENTIALS = {"user": "app", "password": "not-checked"}

SETUP_STATEMENTS = [
    """CREATE TABLE reservation_slots (
        slot_id BIGINT, reservation_date DATE, reservation_time TIME, max_capacity SMALLINT,
        status VARCHAR(20), created_at TIMESTAMP, remark VARCHAR(20))""",
    """INSERT INTO reservation_slots VALUES
        (-9000000000000000000, '2024-03-10', '18:30:00', 8, ' 매진🎂 ',
            '2024-03-10 02:30:00.25', ''),
        (7, NULL, NULL, NULL, '', NULL, NULL),
        (9000000000000000000, NULL, NULL, NULL, NULL, NULL, NULL)""",
    "CREATE TABLE reservations (reservation_date DATE, party_size INT, status VARCHAR(20))",
    """INSERT INTO reservations VALUES ('2024-01-01', 2, 'SUCCESS'), ('2024-01-01', 5, 'SUCCESS '),
        ('2024-03-01', 9, 'NO'), ('2024-03-01', 9, 'NO'), (NULL, NULL, NULL)""",
    "CREATE TABLE users (user_id BIGINT, gender VARCHAR(20))",
]


@pytest.fixture(scope="module")
def url(spark):
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    connection = java.sql.DriverManager.getConnection(
        "jdbc:derby:memory:sources;create=true"
    )
    for statement in SETUP_STATEMENTS:
        connection.createStatement().execute(statement)
    connection.close()
    return "jdbc:derby:memory:sources"


@pytest.mark.parametrize(
    ("stored", "seconds"),
    [
        ("'25:30:00'", 91800),
        ("'91800'", 91800),
        ("TIMESTAMP_NTZ '1970-01-01 09:00:01'", 32401),
    ],
)
def test_converts_time_values_to_seconds(spark, stored, seconds):
    df = spark.sql(f"SELECT {stored} AS RESERVATION_TIME, 1 AS extra")
    assert conform_to_schema(df, "reservation_slots").first().asDict() == {
        "reservation_time": seconds
    }


def test_parses_json_arrays_and_converts_zero_dates_to_null(spark):
    df = spark.sql(
        """SELECT '["a", null]' AS contact_keys, '0000-00-00 00:00' AS created_at"""
    )
    assert conform_to_schema(df, "users").first() == (["a", None], None)
