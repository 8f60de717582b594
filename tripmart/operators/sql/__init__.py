"""Reference SQL for the report queries, one file per query.

Each file states, in plain SQL over the delivered tables (registered as views
under their names), what the query of the same name returns.  The test-suite
runs it on DuckDB and compares the Spark job's rows with it.
"""

from __future__ import annotations

from importlib import resources


#: The records that count as trips, which most files read as ``valid_trips``: a pickup in the
#: month of the file, a later dropoff, a fare, and a distance above 0 and below 100 miles.
VALID_TRIPS = """
SELECT * FROM yellow_trips
WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month
  AND tpep_pickup_datetime < tpep_dropoff_datetime
  AND fare_amount > 0 AND trip_distance > 0 AND trip_distance < 100
"""


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL of one query, complete with the view of valid trips where it reads that."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    if "valid_trips" not in text:
        return text
    return f"WITH valid_trips AS ({VALID_TRIPS})\nSELECT * FROM (\n{text.rstrip()}\n)"
