"""Spark jobs for tracking a fibre-optic network roll-out.

The package turns raw extracts of a project tracker, a network inventory, a
wholesale registry, two billing systems, a help desk and a quote service into
the monthly targets a roll-out team reads: finished works and their
descriptions, a ledger of every port the works built, a registry of box
occupancy, a dated contract history per brand and a daily dollar-rate table.

Layout:

* ``sources``   -- declared schemas, extract readers, payload parsers and the
  versioned table store the jobs publish to.
* ``functions`` -- column expressions shared by many jobs (code cleaning,
  brand by seal, stage parsing, signed amounts).
* ``operators`` -- DataFrame-to-DataFrame building blocks: merges, the
  works/network/billing/fx transforms and the graph iterations.
* ``plans``     -- one function per report or job, taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs that keep targets current.
"""

__version__ = "0.1.0"
