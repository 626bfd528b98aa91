"""Operators of a text-corpus pipeline: search, packing, mixing, sharding, filtering, token
counts and files, duplicate removal and language identification, all as Spark jobs."""
