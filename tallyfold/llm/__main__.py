from tallyfold.cli import main
from tallyfold.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
