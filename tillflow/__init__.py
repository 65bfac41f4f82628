"""tillflow: invoice sales analytics on Spark, in batch and streaming.

Raw invoice CSV lines are typed, validated and priced with built-in column
expressions; sales are totalled per event-time window, country and customer;
file notifications drive a Structured Streaming job that reads each new file
once; exports are split into per-day or per-country folders.

Modules:

* :mod:`tillflow.functions` - column expressions (parsing, cent rounding)
* :mod:`tillflow.operators` - DataFrame-to-DataFrame operators
* :mod:`tillflow.sources` - tables, CSV files and notification streams
* :mod:`tillflow.plans` - runnable reports and batch jobs over a data folder
* :mod:`tillflow.streaming` - the streaming jobs
"""

__version__ = "0.1.0"
