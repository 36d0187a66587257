"""Declarative sync plans and the Spark jobs that execute them."""
