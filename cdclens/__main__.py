from cdclens.cli import main

main()
