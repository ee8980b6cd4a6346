from payscope.cli import main

main()
