"""Entry point for ``python -m schoolsignal`` and spark-submit."""

from schoolsignal.cli import main

if __name__ == "__main__":
    main()
