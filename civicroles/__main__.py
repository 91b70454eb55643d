from civicroles.cli import main

main()
