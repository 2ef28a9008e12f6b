"""Derived attributes of the star schema, each alongside its source column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstar.functions import bands, temporal
from filmstar.functions.arithmetic import rounded_ratio
from filmstar.schemas import CATALOGUE_DATE
from filmstar.sources.tables import read_table


def _release_dates(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    date_columns = temporal.date_dimension_columns("date_published")
    releases = read_table(spark, data_dir, "movies").select(
        "movie_id", "date_published"
    )
    return releases.withColumns({name: date_columns[name] for name in attributes})


def _birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons").select("name_id", "date_of_birth")


def _reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_updates").select("update_id", "rated_at")


def duration_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a duration band to each movie row."""
    durations = read_table(spark, data_dir, "movies").select("movie_id", "duration")
    return durations.withColumn("duration_score", bands.duration_score())


def income_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an income band to each movie row."""
    incomes = read_table(spark, data_dir, "movies").select(
        "movie_id", "worldwide_gross_income"
    )
    return incomes.withColumn("income_score", bands.income_score())


def rating_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a rating band to each rating row."""
    ratings = read_table(spark, data_dir, "ratings").select("movie_id", "avg_rating")
    return ratings.withColumn("rating_score", bands.rating_score())


def age_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an age band to each person row, as of the catalogue date."""
    band = bands.age_category("date_of_birth", CATALOGUE_DATE)
    return _birth_dates(spark, data_dir).withColumn("age_category", band)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the birth year to each person row."""
    year = temporal.calendar_year("date_of_birth")
    return _birth_dates(spark, data_dir).withColumn("birth_year", year)


def current_date_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pinned run date and each person's age on that date, as computed in the star schema."""
    return _birth_dates(spark, data_dir).withColumns(
        {
            "as_of": temporal.resolve_run_date(CATALOGUE_DATE),
            "age": temporal.age_in_years("date_of_birth", CATALOGUE_DATE),
        }
    )


def date_part_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the publication day, month, quarter and year to each movie row."""
    return _release_dates(spark, data_dir, "day", "month", "quarter", "year")


def date_part_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the publication day of week (Sunday = 1) to each movie row."""
    return _release_dates(spark, data_dir, "day_of_week")


def date_part_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ISO week of publication to each movie row."""
    return _release_dates(spark, data_dir, "week")


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date dimension's weekday name (one day after the actual weekday) to each movie row."""
    return _release_dates(spark, data_dir, "day_of_week_name")


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the publication month name to each movie row."""
    return _release_dates(spark, data_dir, "month_name")


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each rating update's timestamp to a date."""
    return _reading_times(spark, data_dir).withColumn(
        "day", F.col("rated_at").cast("date")
    )


def date_trunc_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each rating update's timestamp to the hour."""
    return _reading_times(spark, data_dir).withColumn(
        "hour_start", temporal.hour_start("rated_at")
    )


def to_char_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each rating update's hour as a zero-padded label, '00' to '23'."""
    label = F.lpad(temporal.hour_of_day("rated_at").cast("string"), 2, "0")
    return _reading_times(spark, data_dir).withColumn("hour_label", label)


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the hour labels back to integers and count rating updates per hour of day."""
    hour = F.col("hour_label").cast("bigint").alias("hour_of_day")
    return (
        to_char_hour(spark, data_dir)
        .groupBy(hour)
        .agg(F.count("*").alias("n_readings"))
    )


def hour_12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hour in 12-hour format to each rating update."""
    time_columns = temporal.time_dimension_columns("rated_at")
    return _reading_times(spark, data_dir).withColumn("hour", time_columns["hour"])


def am_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an AM/PM indicator to each rating update."""
    time_columns = temporal.time_dimension_columns("rated_at")
    return _reading_times(spark, data_dir).withColumn("ampm", time_columns["ampm"])


def integer_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stated year minus the publication year for each movie row."""
    year_diff = F.col("yearr") - temporal.calendar_year("date_published")
    return read_table(spark, data_dir, "movies").select(
        "movie_id", year_diff.alias("years_off")
    )


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income per minute for each movie row, using the same rounding as the reports."""
    income_per_minute = rounded_ratio("worldwide_gross_income", "duration").alias(
        "income_per_minute"
    )
    return read_table(spark, data_dir, "movies").select("movie_id", income_per_minute)
