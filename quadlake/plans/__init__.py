"""Business logic, implemented as DataFrame transformations.

Each subpackage covers one domain. Its ``queries`` module runs the transformations on a folder of
landed tables, and its ``sql`` folder contains equivalent plain SQL queries for cross-checking.
"""
