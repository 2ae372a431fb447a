"""Reusable column expressions for the clinic's business rules. All run natively in the JVM."""
