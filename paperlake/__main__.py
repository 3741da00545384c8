import sys

from paperlake.cli import main

main(sys.argv[1:])
