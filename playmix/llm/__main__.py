from playmix.cli import main
from playmix.llm import jobs

main(modules=[jobs], program="playmix.llm")
