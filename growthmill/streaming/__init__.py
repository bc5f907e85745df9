"""Structured Streaming jobs that keep stored tables up to date.

Data can arrive arbitrarily late, so no job uses a watermark and no late row is dropped. Each job produces the
same table as its batch counterpart, regardless of batch boundaries, arrival order or restarts.
"""
