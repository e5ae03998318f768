"""accesslens: web access-log analytics on Apache Spark.

Raw log lines (files or a message topic) become a typed request table;
batch reports rank products and break traffic down by hour and status;
streaming monitors watch for error bursts and unusually busy URLs.
"""

__version__ = "0.1.0"
