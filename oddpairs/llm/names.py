"""Words that personal names are told by: first names, titles, particles and second surnames.

First names that are mostly read as other words or as places (Will, Hope, April,
Christian, Jordan, Victoria ...) are left out; a title still marks such a name.
"""

from __future__ import annotations

from itertools import groupby

WOMEN = """
Abigail Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alexis Alice Alicia Alina Allison Amanda Amber Amelia Amélie Amy Ana Anastasia
Andrea Angela Angelika Angelina Anita Anja Anke Ann Anna Anne Annette Annika Antje Antonia Ashley Astrid Audrey Aurélie Ava Barbara Beate Beatrice Beatriz
Bettina Betty Beverly Birgit Brenda Brigitte Britta Brittany Camille Carla Carmen Carol Caroline Carolyn Catherine Cathy Cécile Céline Chantal Charlene
Cheryl Chiara Chloé Chloe Christa Christina Christine Cindy Clara Claire Claudia Colette Concepción Corinna Cornelia Cristina Cynthia Dagmar Daniela Danielle
Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Elaine Elena Eleanor Elisa Elisabeth Élise Elizabeth Elke Ella Ellen Elsa Emily
Emma Erika Esther Eva Evelyn Fatima Federica Fernanda Fiona Francesca Franziska Frieda Gabriela Gabriele Gabriella Geneviève Gerda Gertrud Gisela Giulia
Gloria Greta Guadalupe Gudrun Hanna Hannah Heather Heidi Heike Helen Helena Helga Hélène Hildegard Ida Ilse Ines Inés Inge Ingrid Irene Irina Isabel Isabella
Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jasmine Jean Jeanne Jennifer Jessica Joan Joanna Johanna Josefa Josephine Joyce Juana Judith Judy Julia
Julie Juliette Karen Karin Katarina Katharina Katherine Kathleen Kathrin Kathryn Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Kristin Lara Larissa Laura
Lauren Lea Léa Lena Leonie Leticia Lina Linda Lisa Lore Lorena Louise Lucía Lucia Lucie Luisa Luise Magdalena Manon Manuela Marcela Margaret Margarita
Margarete Margot Marguerite Maria María Marianne Marie Marilyn Marina Marion Marlene Marta Martha Martina Martine Mary Mathilde Megan Melanie Melissa Mercedes
Mia Michaela Michelle Mildred Mónica Monica Monika Monique Nadia Nadine Nancy Natalia Natalie Natasha Nathalie Nicole Nina Nora Norma Odile Olga Olivia
Pamela Patricia Paula Paulina Pauline Petra Phyllis Pilar Priya Rachel Raquel Rebecca Regina Renate Renée Rita Roberta Rocío Rosa Rosemarie Rosemary Ruth
Sabine Sabrina Samantha Sandra Sara Sarah Sharon Sheila Shirley Silke Silvia Simone Sofía Sofia Sonja Sophia Sophie Stefanie Stephanie Susan Susana Susanne
Svenja Sylvia Sylvie Tamara Tanja Tatiana Teresa Theresa Tiffany Tina Ulrike Ursula Valentina Valérie Vanessa Vera Verónica Veronica Veronika Véronique
Virginie Viviana Waltraud Wendy Ximena Yolanda Yvonne Zoé Zoe
""".split()
MEN = """
Aaron Abdullah Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alexander Alexandre Alexandru Alfred Alfredo Ali Álvaro Andreas Andrei Andrés
Andrew André Andrzej Ángel Anthony Antoine Anton Antonio Armando Arnaud Arthur Arturo Axel Baptiste Benjamin Benoît Bernard Bernd Bernhard Björn Bobby Boris
Brandon Brian Bruce Bruno Bryan Burkhard Carl Carlos Cédric César Charles Christoph Christophe Christopher Claude Clemens Craig Cristian Damien Daniel
Danny David Denis Dennis Detlef Diego Dieter Dietmar Dirk Dmitri Dominik Donald Douglas Dylan Eberhard Eduardo Edward Edwin Elias Emil Emilio Emmanuel Enrique
Eric Erich Erik Ernesto Ernst Esteban Étienne Eugene Fabian Fabien Felipe Felix Fernando Florian Francesco Francis Francisco François Frank Franz Fred Frédéric
Friedrich Fritz Gabriel Gary Georg George Georges Gerald Gerard Gérard Gerardo Gerhard Gilbert Gilles Giovanni Giuseppe Gonzalo Gregor Gregory Guido Guillaume
Guillermo Gustav Gustavo Günter Günther Guy Hans Harald Harold Harry Hartmut Hassan Hector Héctor Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert
Hermann Holger Horst Howard Hubert Hugo Ibrahim Ignacio Igor Ivan Iván Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jeff Jeffrey Jens Jeremy Jérôme
Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Joe Joel Johann Johannes John Johnny Jonas Jonathan Jorge José Jose Josef Joseph Joshua Juan Julien Julio Jürgen
Justin Karl Keith Kenneth Kevin Klaus Konrad Konstantin Kurt Kyle Larry Lars Laurent Lawrence Leo Leon Leonard Leonardo Lothar Louis Luca Lucas Luc Ludwig
Luigi Luis Lukas Lutz Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Marius Mark Markus Martin Marvin Mathias Mathieu Matteo Matthew Matthias
Maurice Mauricio Max Maxime Maximilian Michael Michał Michel Miguel Mike Mohamed Mohammed Moritz Muhammad Nathan Nicholas Nicolas Nicolás Niklas Nikolaus Norbert
Olaf Oliver Olivier Omar Oscar Óscar Oskar Otto Pablo Pascal Patrick Paul Paolo Pavel Pedro Peter Philip Philipp Philippe Pierre Piotr Rafael Rainer Ralf
Ralph Ramón Raúl Raymond Reinhard Rémi René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Roman Romain Ronald Rubén Rudolf Russell Ryan Salvador
Samuel Santiago Scott Sean Sebastian Sébastien Sergei Sergio Siegfried Simon Stefan Stefano Stephan Stéphane Stephen Steve Steven Sven Terry Theodor Theodore
Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Tommy Torsten Tyler Udo Ulrich Uwe Victor Víctor Vincent Vladimir Volker Walter Wayne Werner
Wilhelm William Willy Wolfgang Xavier Yannick Yves Zachary
""".split()
# After these the next word is a surname: German writes common nouns with a capital too.
SURNAME_TITLES = "Herr Herrn Frau".split()
TITLES = "Mr Mrs Ms Miss Dr Prof Professor Sir Monsieur Madame Mme Mlle Señor Señora Señorita Sr Sra Signor Signora".split()
PARTICLES = "van von der den de la le del della di da dos du zu ten ter y".split()
SECOND_SURNAMES = """
Aguilar Álvarez Castillo Castro Chávez Cruz Delgado Díaz Domínguez Fernández Flores García Garcia Gil Gómez Gomez González Gonzalez Gutiérrez Hernández
Hernandez Herrera Jiménez López Lopez Martín Martínez Martinez Medina Mendoza Molina Morales Moreno Muñoz Navarro Núñez Ortega Ortiz Pérez Perez Ramírez
Ramos Reyes Rivera Rodríguez Rodriguez Romero Ruiz Sánchez Sanchez Santos Serrano Silva Soto Suárez Torres Vargas Vázquez
""".split()


def any_of(words: list[str]) -> str:
    """A pattern for one of ``words`` that branches at each letter, so that few are tried at a place."""
    if len(words) == 1:
        return words[0]
    branches = [first + any_of([w[1:] for w in group]) for first, group in groupby(sorted(set(words) - {""}), lambda w: w[0])]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}"
