(?:"(?:[^"]|"")*"?)?[^,\r\n]*
