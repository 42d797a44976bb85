"""End-to-end jobs that read input, run operators and models, and write results and a report.

Each job takes an output directory and overwrites only its own named subdirectories. Failed writes raise an exception.
"""
