"""Season reports for baseball history tables, built on Spark DataFrames.

The package turns the relational season tables (teams, appearances, salaries,
pitching, post-season pitching, All-Star games and Hall of Fame elections) into
four checked, published reports, and exposes the reusable pieces they are made
of: column functions, table operators, sources, sinks, report contracts and a
streaming form of the running ERA aggregate.
"""

__version__ = "0.1.0"
