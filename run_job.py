"""Entry point for spark-submit, which cannot run `python -m bidlane`. Accepts the same arguments."""

from bidlane.__main__ import main

if __name__ == "__main__":
    main()
