"""The analytics, as functions from DataFrames to DataFrames.

Money stays decimal throughout, and text compares exactly: ``VIP`` and ``vip`` are two segments.
Unless a function says otherwise, sums and means skip nulls, an empty sum is 0, an empty mean is
null, and exact values are rounded half to even.

Most operators only extend a plan. Those that fit a model with MLlib, or read an aggregate more than
once, run jobs when they are called and keep a checkpoint in the session's shared folder.
"""
