"""marketbook: stock-portfolio analytics on Spark.

The package turns a trade ledger and market-data feeds into portfolio tables:

* ``sources``   decode landed JSON responses (catalogue, quotes, info, news) and
                fan requests out over executors;
* ``operators`` pure DataFrame -> DataFrame functions: positions, returns, the
                stock dimension, incremental-load logic and data-quality reports;
* ``sinks``     snapshot, truncate-and-load, append and backup writers;
* ``plans``     end-to-end jobs and ready-made reports over a folder of tables;
* ``streaming`` Structured Streaming versions of the decoders and loads;
* ``functions`` column-level helpers shared by all of the above.

Every function builds a lazy plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
