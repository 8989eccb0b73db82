"""dialstat: subscriber-history and call-record analytics on Spark DataFrames.

Sub-packages:

* ``functions`` -- ``Column -> Column`` cleaners (durations, IMEIs, timestamps, dates).
* ``sources``   -- schemas, readers, writers and the daily zone layout.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (ownership runs,
  call cleaning, caller profiles, ranking, reconciliation, sketches, graphs).
* ``plans``     -- end-to-end batch jobs and reports over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the cleaning and rollups.
"""

__version__ = "0.1.0"
