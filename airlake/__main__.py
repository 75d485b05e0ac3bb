"""Entry point for `python -m airlake`."""

from airlake.cli import main

if __name__ == "__main__":
    main()
