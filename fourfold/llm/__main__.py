from fourfold.llm.cli import main

main()
