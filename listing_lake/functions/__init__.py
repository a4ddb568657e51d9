"""Column expressions for cleaning: text, time, money, codes and places.

Each helper returns a native Spark ``Column`` so cleaning stays inside
whole-stage code generation.
"""
