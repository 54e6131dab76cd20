"""Individual pipeline steps that can be run in isolation.

Use them to debug a wrong value on a chart by inspecting the output of any step between the landed pages and the
rendered bar. They add no logic: each one calls the same function as the full job.
"""
