"""Jobs built from the operators: gold analytics, medallion runs, run-log
reporting, customer state and question answering."""
