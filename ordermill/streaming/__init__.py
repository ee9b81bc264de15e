"""Structured Streaming jobs.

No job uses a watermark. Events can arrive days late or have timestamps weeks in the future, and a
watermark would drop valid orders in both cases. The trade-off is that state grows with the number
of orders, so it is stored in RocksDB rather than on the heap.

Each ``start_*`` function starts a job that resumes from its checkpoint. A companion query function takes
``(spark, data_dir)``, streams the data directory's tables through the job and returns the final output.
"""
