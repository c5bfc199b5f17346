"""Column-level cleansing rules and helpers, all native Spark expressions."""

from vaxlake.functions.rules import *
